"""Reusable operators: ranking, exact-row deduplication, skew-safe joins and
the replace-by-key table."""
