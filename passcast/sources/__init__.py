"""Reading the raw sources, loading them into raw tables, and the load log."""
