"""Structured Streaming upkeep of the report tables from report lines read as a stream."""
