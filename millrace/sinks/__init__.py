"""Writers for file exports, catalog tables and databases."""
