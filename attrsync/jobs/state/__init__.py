"""Jobs that diff, reconcile or rebuild the state table."""
