"""Data sources and sinks: topics, input datasets, storage and scratch space."""
