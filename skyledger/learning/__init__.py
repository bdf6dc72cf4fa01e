"""Models fitted to the observations to capture patterns that the trailing z-score misses."""
