"""Core sync logic: settings, stored tables, run execution and customer erasure."""
