"""Register, update, validate and archive members."""
