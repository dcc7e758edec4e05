"""Readers for landed tables and line archives, and table/CSV sinks."""
