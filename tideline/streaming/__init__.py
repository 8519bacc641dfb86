"""Structured Streaming helpers: run to the end, merge batches, audit."""
