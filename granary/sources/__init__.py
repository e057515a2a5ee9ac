"""I/O for input tables, zip archives, CSV and JSON files, and versioned published outputs."""
