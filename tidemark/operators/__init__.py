"""Reusable DataFrame operators; column names are parameters."""
