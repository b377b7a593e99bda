"""Jobs over arriving data: Structured Streaming versions of the counts, and
daily merges of new batches into stored tables."""
