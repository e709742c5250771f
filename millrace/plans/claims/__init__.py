"""Insurance claims: emailed claim files, the master table, and its enrichment from the policy table."""
