"""End-to-end sync runs against a mock CRM endpoint."""
