"""Composed jobs (``pipeline``) and one runnable job per query (``jobs``)."""
