"""Reusable DataFrame steps the census reports are built from."""
