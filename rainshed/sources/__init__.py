"""Data sources and sinks: the raw input tables and the result store."""
