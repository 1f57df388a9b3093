"""Readers for landed snapshot files and the stored tables."""
