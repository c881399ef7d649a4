"""Structured Streaming jobs: micro-batches handed to table writers, with checkpoints and row counts."""
