"""Runnable jobs that read input, chain the library's transformations and publish the results."""
