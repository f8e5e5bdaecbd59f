"""Collection usage analytics: trends over time and borrowing patterns."""
