"""Row-level operators: newest row per key, merges, incremental loads, limits."""
