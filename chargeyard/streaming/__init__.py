"""Structured Streaming jobs driven by the arrival of published files."""

__all__ = [
]
