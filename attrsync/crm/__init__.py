"""CRM integration: build requests, send them from the executors, and parse archived requests."""
