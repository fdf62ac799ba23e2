"""Column expressions and small helpers. Nothing here reads, writes or shuffles data."""
