"""Readers and writers for raw tables, spreadsheet files, the catalog, databases and folders."""
