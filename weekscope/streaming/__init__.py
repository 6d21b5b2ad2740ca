"""Structured Streaming jobs that keep the event-level tables current while the export arrives."""
