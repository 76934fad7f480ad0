"""Structured Streaming jobs that update tables and alerts as feedback arrives."""
