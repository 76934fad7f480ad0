"""Anomaly detectors that distinguish complaint spikes from normal variation."""
