"""Structured Streaming jobs: incremental loading of landing files and incremental reconciliation."""
