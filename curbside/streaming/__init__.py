"""Structured Streaming jobs. Each starts a query with its own checkpoint and
returns the ``StreamingQuery``; the caller decides how long it runs."""
