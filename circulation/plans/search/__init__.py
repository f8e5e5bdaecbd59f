"""Catalogue title search and search log analytics."""
