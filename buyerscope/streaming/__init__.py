"""Structured Streaming versions of the analyses that are kept current as rows arrive."""
