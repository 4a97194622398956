"""Jobs that process review versions."""
