"""Structured Streaming jobs that keep the warehouse current as extract
batches land."""
