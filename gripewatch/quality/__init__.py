"""Quality checks for the feed, the stored tags and the tagging models."""
