"""Reusable DataFrame operators and pipeline stages."""
