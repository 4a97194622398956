"""Read input tables and write the tables managed by the sync."""
