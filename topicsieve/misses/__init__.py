"""Analysis of lookup misses: non-null messages with no match in the keyed table."""
