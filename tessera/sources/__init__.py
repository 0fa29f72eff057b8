"""Connectors: landed files by format name, numbered text lines, catalog
tables with save modes and layouts, XML documents and JDBC tables."""
