"""Exact Jaccard similarity self-join of documents on their word n-grams.

`shingles` summarises each text, `join` generates candidates and assigns them to tiles, and `tiles`
compares the documents within each tile.
"""

from circulation.llm.jaccard.join import (
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from circulation.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similar_groups", "similar_pairs"]
