"""Readers for landed bus messages and the reference dimensions."""
