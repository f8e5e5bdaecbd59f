"""Simple listing and count queries for desk staff."""
