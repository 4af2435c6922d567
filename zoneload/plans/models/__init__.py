"""Models fitted on the feed data."""
