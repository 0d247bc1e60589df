"""Structured Streaming jobs: the live user-day rollup and live scoring."""
