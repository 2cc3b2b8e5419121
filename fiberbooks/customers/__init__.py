"""Fiber customer accounts, monthly contract history and retention."""
