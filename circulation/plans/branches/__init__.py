"""Load another branch's export and merge it into the stored tables."""
