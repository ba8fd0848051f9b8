"""Structured Streaming jobs: incremental export loads and the live answer feed."""
