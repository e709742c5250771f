"""Generic table loads from databases and into catalogs."""
