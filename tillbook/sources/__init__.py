"""Storage I/O for delivered files, the warehouse, scratch space and databases."""
