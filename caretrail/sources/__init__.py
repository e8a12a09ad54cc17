"""Reading delivered tables and files, and writing layer tables."""
