"""DataFrame operators of the warehouse: ingest, vault, history, star, PIT,
table reads, layout and data lifecycle."""
