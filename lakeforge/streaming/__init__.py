"""Structured Streaming jobs: Bronze landing, Silver refinement and streaming aggregates."""
