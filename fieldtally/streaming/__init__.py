"""Structured Streaming jobs that upsert each micro-batch into keyed tables."""
