"""Readers for files, log directories, email and databases."""
