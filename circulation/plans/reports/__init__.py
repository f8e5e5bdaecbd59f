"""Operational reports on loans and members, exposed as DataFrames and as SQL views and functions."""
