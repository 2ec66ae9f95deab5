"""Incremental ingestion of landing files and API replies with Structured Streaming."""
