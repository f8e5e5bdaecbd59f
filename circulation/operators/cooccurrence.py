"""Find item pairs with enough common readers, without enumerating every pair for every reader.

Two filters from set-similarity joins prune candidates while keeping the result exact. With prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006), items with k common readers still share one after
each excludes its k - 1 highest-degree readers from its prefix. Accounts that have read almost
everything therefore generate no candidates. A bitmap of each item's readers (Sandes, Teodoro and
Melo, 2020) then bounds the overlap inside the join, so the join emits few false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    when,
)

from circulation.operators.joins import PAIRS_PER_TILE, skew_join, tiled_join
from circulation.operators.rows import spread, top_n_per_group, union_all
from circulation.sources.scratch import materialise, materialise_and_aggregate

LINKS_PER_TASK = 200_000

_BITMAP_COLUMNS = [f"word_{index}" for index in range(8)]


def frequent_pairs(links: DataFrame, min_common: int) -> DataFrame:
    """Return the pairs `item_a < item_b` with at least `min_common` common readers.

    Adds `common_readers`, and each item's reader count as `readers_a` and `readers_b`. `links`
    must hold distinct `(reader, item)` rows. It is read several times, so materialise it first.

    A common reader either generates the pair as a candidate or is outside both items' prefixes.
    The latter are counted from the two short `set_aside` arrays inside the join, so a pair is
    shuffled only once.
    """
    if min_common < 2:
        raise ValueError("min_common must be at least 2")
    reader_degrees = links.groupBy("reader").agg(count("*").alias("breadth"))
    links_with_degree = materialise(skew_join(links, reader_degrees, "reader"))
    item_profiles = materialise(_build_item_profiles(links_with_degree, min_common))
    in_prefix = ~array_contains("set_aside", col("reader"))
    enriched_links, task_count = materialise_and_aggregate(
        skew_join(links_with_degree, item_profiles, "item").withColumn(
            "proposes", in_prefix
        ),
        _pairing_task_count(),
    )
    return (
        union_all(
            _canonicalise_pairs(pairs)
            for pairs in _generate_candidate_pairs(
                enriched_links, min_common, task_count
            )
        )
        .groupBy("item_a", "item_b", "readers_a", "readers_b", "set_aside")
        .agg((count("*") + col("set_aside")).alias("common_readers"))
        .filter(col("common_readers") >= min_common)
        .drop("set_aside")
    )


def _is_high_degree_reader() -> Column:
    return col("breadth") > PAIRS_PER_TILE**0.5


def _pairing_task_count() -> Column:
    """Build an aggregate for the number of tasks needed to pair low-degree readers' items.

    Both links and pairs per task are limited, since a task sorts its links for both sides of the
    join and keeps a count for every pair it finds. The pair count is quadratic in a reader's
    degree, which file sizes do not reflect.
    """
    pairs_per_link = when(~_is_high_degree_reader(), col("breadth") - 1)
    link_count = count(pairs_per_link)
    pair_count = F.sum(pairs_per_link) / 2
    return ceil(greatest(link_count / LINKS_PER_TASK, pair_count / PAIRS_PER_TILE))


def _generate_candidate_pairs(
    enriched_links: DataFrame, min_common: int, task_count: int
) -> list[DataFrame]:
    """Return the candidate pairs from low-degree readers and from high-degree readers.

    A pair appears once per common reader in either item's prefix. A low-degree reader's pairs fit
    into one tile, so both sides of that self-join reuse the same shuffle.
    """
    low_degree = spread(
        enriched_links.filter(~_is_high_degree_reader()).drop("breadth"),
        "reader",
        min_tasks=task_count,
    )
    high_degree = enriched_links.filter(_is_high_degree_reader()).drop("breadth")
    is_ordered = col("item_a") < col("item_b")
    passes_bitmap_filter = _common_readers_upper_bound() >= min_common
    low_degree_pairs = _suffix_columns(low_degree, "a").join(
        _suffix_columns(low_degree, "b").hint("merge"), "reader"
    )
    high_degree_pairs = tiled_join(
        _suffix_columns(high_degree.filter("proposes"), "a"),
        _suffix_columns(high_degree, "b"),
        ["reader"],
    )
    return [
        low_degree_pairs.filter(
            is_ordered & (col("proposes_a") | col("proposes_b")) & passes_bitmap_filter
        ),
        high_degree_pairs.filter(
            (is_ordered | ~col("proposes_b")) & passes_bitmap_filter
        ),
    ]


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    """Put the lower item of each pair first, and count the readers in both `set_aside` arrays."""
    is_ordered = col("item_a") < col("item_b")
    ordered_columns = [
        when(is_ordered, col(f"{name}_{a}"))
        .otherwise(col(f"{name}_{b}"))
        .alias(f"{name}_{a}")
        for name in ("item", "readers")
        for a, b in ("ab", "ba")
    ]
    common_excluded_count = size(array_intersect("set_aside_a", "set_aside_b"))
    return pairs.select(*ordered_columns, common_excluded_count.alias("set_aside"))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"{c}_{suffix}" for c in df.columns if c != "reader"}
    )


def _build_item_profiles(links_with_degree: DataFrame, min_common: int) -> DataFrame:
    """Compute each item's reader count, bitmap and readers outside its prefix (`set_aside`)."""
    bit_index = pmod(F.hash("reader"), lit(64 * len(_BITMAP_COLUMNS)))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = [
        bit_or(when(shiftright(bit_index, 6) == word_index, mask).otherwise(0)).alias(
            word
        )
        for word_index, word in enumerate(_BITMAP_COLUMNS)
    ]
    top_readers = top_n_per_group(
        links_with_degree, ["item"], [desc("breadth"), desc("reader")], min_common - 1
    )
    excluded_readers = top_readers.groupBy("item").agg(
        collect_list("reader").alias("set_aside")
    )
    return (
        links_with_degree.groupBy("item")
        .agg(count("*").alias("readers"), *bitmap)
        .filter(col("readers") >= min_common)
        .withColumn(
            "collisions",
            col("readers") - sum(bit_count(word) for word in _BITMAP_COLUMNS),
        )
        .join(excluded_readers, "item")
    )


def _common_readers_upper_bound() -> Column:
    """Return an upper bound on common readers: shared bitmap bits plus possible hash collisions."""
    shared_bits = sum(
        bit_count(col(f"{w}_a").bitwiseAND(col(f"{w}_b"))) for w in _BITMAP_COLUMNS
    )
    return shared_bits + least("collisions_a", "collisions_b")
