"""Labelling feedback with sentiment, root cause, urgency and a summary."""
