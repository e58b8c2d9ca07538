"""Table schemas, readers, writers and the shared working folder."""
