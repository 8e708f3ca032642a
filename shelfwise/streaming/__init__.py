"""Incremental capture of the store's extracts with Structured Streaming."""
