"""Structured Streaming jobs over arriving transactions, logs, orders and rollup loads."""
