"""Upsert streams of keyed JSON messages into partitioned current-state tables."""
