"""Structured Streaming jobs over arriving responses, archives and consent outcomes."""
