"""Jobs that maintain or analyze the audit log."""
