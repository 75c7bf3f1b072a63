"""Retry-safe sinks: writes are atomic and never delete existing data."""
