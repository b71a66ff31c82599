"""Readers for the session export, the raw hit log and the product catalog."""
from shoplens.sources.sessions import in_range, prefix_bounds, prefix_scan, range_scan, read_sessions, with_prefix

__all__ = [
    "in_range",
    "prefix_bounds",
    "prefix_scan",
    "range_scan",
    "read_sessions",
    "with_prefix",
]
