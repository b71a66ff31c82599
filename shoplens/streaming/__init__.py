"""Structured Streaming jobs over the raw hit log and the session exports."""
