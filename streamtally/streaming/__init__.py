"""Structured Streaming jobs: replay-safe stores driven by ``foreachBatch``."""
