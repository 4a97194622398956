"""Jobs that analyze bonus grants."""
