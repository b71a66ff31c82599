"""Reusable DataFrame operators: final session versions, unnesting, sessionization."""
