"""Structured Streaming loads: source feeds read as streams with a checkpoint, each
micro-batch merged into the warehouse by the same idempotent operators as the batch loads."""
