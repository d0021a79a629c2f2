"""Data sources: stored tables, live topics and replays of recorded topics."""
