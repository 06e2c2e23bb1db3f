"""Readers for source extracts, the load calendar and the masking policy."""
