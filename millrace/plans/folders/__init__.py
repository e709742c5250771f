"""Domain-agnostic jobs that operate on directories of files."""
