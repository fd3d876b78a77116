"""Structured Streaming jobs that incrementally update tables from files in a landing directory."""
