"""Structured Streaming jobs that keep the silver and gold tables current."""

__all__ = [
]
