"""Structured Streaming parts: online features in the state store and streaming jobs."""
