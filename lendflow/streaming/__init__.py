"""Structured Streaming over deliveries: incremental core tables, running totals and counters."""
