"""Incremental intake: Structured Streaming over landed documents and an
append-facts / recompute-derived warehouse state."""
