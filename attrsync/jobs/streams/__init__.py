"""Jobs that replay stored tables as streams."""
