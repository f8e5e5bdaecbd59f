"""Create, verify and restore snapshots of the stored tables."""
