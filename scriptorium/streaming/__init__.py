"""Streaming and incremental jobs: running counts that survive restarts, daily merges."""
