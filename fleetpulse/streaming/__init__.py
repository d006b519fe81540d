"""Incremental loads with Structured Streaming: landing captures, staging
positions, and the incremental refresh, each restartable from a checkpoint."""
