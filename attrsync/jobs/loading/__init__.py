"""Jobs that load and validate input tables."""
