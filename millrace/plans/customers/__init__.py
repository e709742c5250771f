"""Customer tables: change data capture (CDC) from nightly snapshots, and PII masking."""
