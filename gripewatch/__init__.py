"""Customer-feedback analytics on Spark: tag reviews and tickets, store them and detect complaint spikes."""

__version__ = "0.1.0"
