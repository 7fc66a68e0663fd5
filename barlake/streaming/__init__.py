"""Structured Streaming jobs: snapshot pickup into silver and request counts."""
