"""Reusable DataFrame transforms over event tables."""
