"""Volume, root cause mix and pain score metrics for tagged feedback, and the dashboard report built from them."""
