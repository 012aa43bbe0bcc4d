"""Table schemas, readers, writers and versioned stored tables."""
