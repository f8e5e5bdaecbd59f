"""Data quality audits for constraint violations and inconsistent rows."""
