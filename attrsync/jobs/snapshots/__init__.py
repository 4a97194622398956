"""Jobs that process customers and their derived attributes."""
