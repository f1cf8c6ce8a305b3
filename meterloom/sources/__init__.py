"""Input table readers, parsers for raw files and payloads, and output storage."""
