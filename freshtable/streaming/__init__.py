"""Structured Streaming jobs. None uses a watermark, so records are never dropped for lateness."""
