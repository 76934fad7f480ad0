"""Lightweight models trained on feedback data: local taggers, topic clustering and forecasting."""
