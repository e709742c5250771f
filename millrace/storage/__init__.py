"""Storage for job-managed tables, kept as plain Parquet directories on a shared file system."""
