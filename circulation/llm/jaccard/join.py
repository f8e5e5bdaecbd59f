"""Similarity join that avoids all-pairs comparison of large clusters, with no false negatives.

1. Documents with identical shingle sets are deduplicated, with the minimum id as representative.
2. Similar sets share a size band and a shingle early enough in both prefixes. Such sets are keyed
   by the minimum id with that shingle, their leader. A cell is the group of sets with the same
   leader and band, and every similar pair falls within a cell.
3. A bitmap filter splits each cell into groups that may contain a similar pair, and these become
   the new cells.
4. Only their members are joined to the full shingle sets, and compared in tiles of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nvl,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from circulation.llm.frames import (
    freeing_shuffles,
    select_one_row_per_key,
    coalesce_to_empty,
    row_key,
)
from circulation.llm.jaccard import tiles
from circulation.llm.jaccard.shingles import (
    Similarity,
    with_shingle_sets,
    with_shingle_summaries,
)
from circulation.operators.components import label_components
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.sources.scratch import (
    drop_materialised,
    materialise,
    materialise_and_count,
)

MAX_BLOCK_DOCUMENTS = 256
MAX_BLOCK_SHINGLES = 1 << 21

_CELL_KEYS = ["leader", "band"]
_EDGES_PER_TASK = 10_000


@dataclass(frozen=True)
class _Candidates:
    """The output of candidate generation, before exact verification.

    `members` has the `id`, `size` and `representative` of each document. `cells` has one row per
    representative and cell, with its `slack` in that cell, the cell's member `count` and the
    `block_size` for its band. `sets` has the shingles of those representatives.
    """

    members: DataFrame
    cells: DataFrame
    sets: DataFrame
    similarity: Similarity

    def links(self, placed: DataFrame, spanning: bool) -> DataFrame:
        with_sets = skew_join(placed.select(tiles.PLACEMENT_COLUMNS), self.sets, "id")
        return tiles.links(with_sets, self.similarity, spanning)

    def promising(self, placed: DataFrame) -> DataFrame:
        """Filter tile placements by bitmap alone, to avoid shuffling full sets that cannot match."""
        with_signatures = placed.select(tiles.PLACEMENT_COLUMNS).join(
            self.sets.drop("shingles"), "id"
        )
        return tiles.with_partner(with_signatures, self.similarity)


def similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_documents: int = MAX_BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster similar documents, returning each row's integer id, `n_shingles` and `component_id`.

    `component_id` is the minimum id in the row's connected component of the similarity graph. A
    text that is null or has no words is a singleton. A row with a null id matches nothing and has
    a null component. Rows that share an id are treated as one document with the edges of all
    their texts. Only `id_col` and `text_col` are read.

    An oversized cell is first connected in linear time by a ring of tiles that share a hub. Only
    members left outside its largest component are then compared with all the others, starting
    with the bitmap filter.
    """
    with freeing_shuffles(docs.sparkSession):
        candidates = _generate_candidates(
            docs, similarity, id_col, text_col, block_documents
        )
        duplicate_edges = candidates.members.select(
            col("representative").alias("a"), col("id").alias("b")
        )
        edges = (
            candidates.links(_build_ring_tiles(candidates.cells), spanning=True)
            .select("a", "b")
            .union(duplicate_edges)
        )
        components = label_components(edges, "id", _EDGES_PER_TASK)

        unresolved, count = materialise_and_count(
            _find_unresolved_cells(candidates.cells, components)
        )
        if count:
            missed_edges = candidates.links(
                candidates.promising(_build_grid_tiles(unresolved)), spanning=True
            )
            missed_edges, count = materialise_and_count(missed_edges.select("a", "b"))
        if count:
            edges = missed_edges.union(components.select("component", "id"))
            components = label_components(edges, "id", _EDGES_PER_TASK)
        drop_materialised(candidates.cells, candidates.sets, unresolved)
    return candidates.members.join(components, "id", "left").select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_documents: int = MAX_BLOCK_DOCUMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    Each pair has the representatives of the two sets, `a` < `b`, and their `jaccard`. The mapping
    has each row's `id_col` and `representative`. Nulls, empty texts and duplicate ids are handled
    as in `similar_groups`. Prefer that function for large clusters of near-duplicates, where the
    number of pairs is quadratic.
    """
    with freeing_shuffles(docs.sparkSession):
        candidates = _generate_candidates(
            docs, similarity, id_col, text_col, block_documents
        )
    all_pairs_columns = {
        "label": col("id"),
        "is_stray": lit(True),
        "strays": col("count"),
    }
    pairs = candidates.links(
        _build_grid_tiles(candidates.cells.withColumns(all_pairs_columns)),
        spanning=False,
    )
    return (
        pairs.groupBy("a", "b").agg(
            F.max(pairs["overlap"] / pairs["union"]).alias("jaccard")
        ),
        candidates.members.select(col("id").alias(id_col), "representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each `similar_groups` cluster, unmodified.

    Rows with a null id are kept. Rows with the same id and text are deduplicated.
    """
    groups = similar_groups(docs, similarity, id_col, text_col).toDF(
        "id", "size", "component"
    )
    duplicates = groups.filter("id != component")
    keys = docs.select(row_key(id_col, text_col).alias("row"))
    return select_one_row_per_key(
        docs,
        keys.join(duplicates, col("row.id") == duplicates["id"], "anti"),
        id_col,
        text_col,
    )


def _generate_candidates(
    docs: DataFrame,
    similarity: Similarity,
    id_col: str,
    text_col: str,
    block_documents: int,
) -> _Candidates:
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"),
        coalesce_to_empty(text_col).alias("text"),
    )
    summaries = materialise(with_shingle_summaries(texts, similarity))
    eligible = summaries.filter("size > 0 AND id IS NOT NULL")
    id_ranges = eligible.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    members = materialise(
        skew_join(summaries, id_ranges.filter("first < last"), "digest", "left").select(
            "id",
            "size",
            when(isnotnull("id"), nvl("first", "id")).alias("representative"),
        )
    )
    summary_aggs = [
        first(column).alias(column) for column in ("size", "signature", "prefix")
    ]
    representatives = materialise(
        eligible.groupBy("digest").agg(F.min("id").alias("id"), *summary_aggs)
    )
    drop_materialised(summaries)

    assignments = materialise(_assign_cells(representatives, similarity))
    with_counts = materialise(
        _with_cell_counts(assignments, similarity, block_documents)
    )
    filtered = materialise(
        _filter_cells_by_bitmap(with_counts, representatives, similarity)
    )
    cells = materialise(_with_cell_counts(filtered, similarity, block_documents))
    drop_materialised(representatives, assignments, with_counts, filtered)
    candidate_texts = texts.join(cells, "id", "left_semi").distinct()
    return _Candidates(
        members,
        cells,
        materialise(with_shingle_sets(candidate_texts, similarity)),
        similarity,
    )


def _band_ratio(similarity: Similarity) -> float:
    """Return the size ratio between consecutive bands. A set's matches span at most two bands."""
    return max(1.1, (100 / similarity.percent) ** 2)


def _assign_cells(representatives: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each set's `id` to its cells, with its `slack`: how much larger a match may be.

    Applies positional filtering (Xiao, Wang, Lin and Yu, 2008): two sets have no overlap before
    their first common shingle, so its prefix position gives an upper bound, `reach`, on the size
    of a match. A set is assigned to a shingle's leader only if the sets containing that shingle
    can satisfy the bound in both directions. This prunes pages that share a template but have too
    much unique content to be similar.

    A pair is compared in the band of its larger set, so a set is also replicated to a higher band
    within its `reach`.
    """
    size = col("size")
    max_match_size = col("reach")
    percent = similarity.percent
    bands = sequence(
        _size_band(size, similarity),
        _size_band(greatest(size, max_match_size), similarity),
    )
    postings = (
        representatives.select(
            "id", "size", posexplode("prefix").alias("place", "token")
        )
        .withColumn(
            "reach", expr(f"{100 + percent} * (size - place) div {percent} - size")
        )
        .withColumn("band", explode(bands))
        .select("id", "size", "reach", "band", xxhash64("band", "token").alias("token"))
    )
    token_stats = postings.groupBy("token").agg(
        F.min("id").alias("leader"),
        F.count("*").alias("holders"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.max(max_match_size).alias("farthest"),
    )
    has_set_in_band = _size_band(col("largest"), similarity) == col("band")
    return (
        skew_join(postings, token_stats.filter("holders > 1"), "token")
        .filter(
            has_set_in_band
            & (max_match_size >= col("smallest"))
            & (size <= col("farthest"))
        )
        .groupBy(*_CELL_KEYS, "id")
        .agg(F.max(max_match_size - size).alias("slack"))
    )


def _size_band(size: Column, similarity: Similarity) -> Column:
    return floor(log(_band_ratio(similarity), size))


def _with_cell_counts(
    members: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    """Add the member `count` of each row's cell and the `block_size` for its band."""
    max_sets = ceil(
        MAX_BLOCK_SHINGLES / F.pow(_band_ratio(similarity), col("band") + 1)
    )
    with_counts = skew_join(members, members.groupBy(_CELL_KEYS).count(), _CELL_KEYS)
    return with_counts.withColumn("block_size", least(max_sets, lit(block_documents)))


def _filter_cells_by_bitmap(
    cells: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune and split cells with the bitmap filter. Oversized cells pass through unfiltered.

    Near-duplicates may be assigned to many unrelated leaders that happen to share a shingle with
    them. Re-keying them by their own leader merges those cells, so their sets are shuffled once
    instead of once per cell.
    """
    is_own_band = col("band") == _size_band(col("size"), similarity)
    side = when(is_own_band, tiles.BOTH_SIDES).otherwise(tiles.ROWS)
    small_cells = (
        cells.filter(~_is_oversized_cell())
        .join(representatives, "id")
        .withColumns({"row_block": lit(0), "column_block": lit(0), "side": side})
        .select(*tiles.TILE_KEYS, "side", "id", "size", "signature")
    )
    oversized_cells = cells.filter(_is_oversized_cell()).select(
        *_CELL_KEYS, "id", "slack"
    )
    remaining = union_all(
        [oversized_cells, tiles.filter_by_bitmap(small_cells, similarity)]
    )
    return remaining.groupBy(*_CELL_KEYS, "id").agg(F.max("slack").alias("slack"))


def _is_oversized_cell() -> Column:
    return col("count") > col("block_size")


def _block_count(num_members: Column) -> Column:
    return ceil(num_members / col("block_size"))


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64(*_CELL_KEYS, "id"), num_blocks)


def _build_ring_tiles(cells: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a cell with the next. A small cell is a single tile.

    The member with the most slack has the least unique content, like the original of a set of
    edited copies. The copies may all match it without matching each other, so it is replicated to
    every tile of an oversized cell as the hub.
    """
    num_blocks = _block_count(col("count"))
    block = _hash_to_block(num_blocks)
    block_and_next = array_distinct(array(block, (block + 1) % num_blocks))
    ring = cells.withColumn("row_block", explode(block_and_next))
    hub_id = F.max(struct("slack", "id"))["id"].alias("id")
    hubs = skew_join(
        ring.filter(_is_oversized_cell()).select(*_CELL_KEYS, "row_block").distinct(),
        cells.filter(_is_oversized_cell()).groupBy(_CELL_KEYS).agg(hub_id),
        _CELL_KEYS,
    )
    placed = union_all(
        [
            ring.withColumn("side", lit(tiles.BOTH_SIDES)),
            hubs.withColumn("side", lit(tiles.HUB)),
        ]
    )
    return placed.withColumns({"column_block": col("row_block"), "label": col("id")})


def _find_unresolved_cells(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Return the oversized cells that have members outside their largest component, `core`.

    These non-core members are flagged by `is_stray` and counted in `strays`.
    """
    oversized_cells = cells.filter(_is_oversized_cell()).join(components, "id", "left")
    oversized_cells = oversized_cells.withColumn("label", nvl("component", "id"))
    component_sizes = oversized_cells.groupBy(*_CELL_KEYS, "label").agg(
        F.count("*").alias("share")
    )
    cell_stats = component_sizes.groupBy(_CELL_KEYS).agg(
        F.max(struct("share", "label"))["label"].alias("core"),
        (F.sum("share") - F.max("share")).alias("strays"),
    )
    unresolved = skew_join(oversized_cells, cell_stats.filter("strays > 0"), _CELL_KEYS)
    return unresolved.withColumn("is_stray", col("label") != col("core"))


def _build_grid_tiles(cells: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core block with every block of its cell exactly once."""
    non_core_blocks = _block_count(col("strays"))
    core_blocks = _block_count(col("count") - col("strays"))
    block = when(col("is_stray"), _hash_to_block(non_core_blocks))
    block = block.otherwise(non_core_blocks + _hash_to_block(core_blocks))
    num_tiles = non_core_blocks + when(col("is_stray"), core_blocks).otherwise(0)
    other_block = col("other")
    side = when(block < other_block, tiles.ROWS).when(
        block > other_block, tiles.COLUMNS
    )
    return cells.withColumn(
        "other", explode(sequence(lit(0), num_tiles - 1))
    ).withColumns(
        {
            "row_block": least(block, other_block),
            "column_block": greatest(block, other_block),
            "side": side.otherwise(tiles.BOTH_SIDES),
        }
    )
