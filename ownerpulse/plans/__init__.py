"""Jobs: each reads a folder of tables and runs one analysis."""
