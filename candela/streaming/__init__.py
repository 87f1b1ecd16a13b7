"""Structured Streaming jobs: bars from the trade feed, and the minute feed's
features, predictions and session snapshots."""
