"""Readers for the raw inputs: recorded topics, topic streams, seed lines and stored tables."""
