"""Item status maintenance and inventory management."""
