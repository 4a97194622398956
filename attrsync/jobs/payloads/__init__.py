"""Jobs that build or parse request bodies."""
