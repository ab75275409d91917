"""Incremental forms of the loads and reports, on Structured Streaming."""
