"""Structured Streaming collectors and stateful jobs over landed posts."""
