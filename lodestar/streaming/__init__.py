"""Structured Streaming jobs over landed extracts: quality monitoring and loading."""
