"""Structured Streaming jobs over landing tables that grow as replies arrive."""
