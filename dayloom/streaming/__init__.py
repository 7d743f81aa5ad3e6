"""Structured Streaming jobs: landed rows arrive as files, tables are kept current."""
