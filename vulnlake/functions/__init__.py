"""Column-level functions: timestamps, lists, CPE names, keywords and display fields."""
