"""Table schemas, readers, writers and the store for job outputs."""
