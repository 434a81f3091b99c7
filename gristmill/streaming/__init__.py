"""Structured Streaming jobs over the feeds: incremental current-state
tables and daily counts that survive restarts through their checkpoints."""
