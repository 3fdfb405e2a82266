"""Structured Streaming jobs. Every sink is keyed by batch, so replaying a batch is idempotent."""
