"""Column expressions: JSON extraction, casts, time buckets, link text rules."""
