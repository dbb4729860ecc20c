"""Reusable DataFrame operators: dedupe, ordering, keys, quality, changes."""
