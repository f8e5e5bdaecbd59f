"""Exact deduplication with salted aggregation to handle skew, using only built-in functions.

Duplicates are aggregated in three stages, each grouping by the full text as well as its digest:
within each input partition, then per salted digest, and finally across salts. No task processes
more than a fraction of the rows of a heavily duplicated text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from circulation.llm.frames import (
    WHITESPACE,
    freeing_shuffles,
    select_one_row_per_key,
    coalesce_to_empty,
    row_key,
)
from circulation.operators.joins import skew_join
from circulation.sources.scratch import materialise, materialise_and_aggregate

NUM_SALTS = 64
MAX_SALTED_DIGESTS = 100_000


def single_spaced(text: Column) -> Column:
    """Collapse consecutive whitespace into one space. The regex skips existing single spaces."""
    return regexp_replace(text, rf"[\x09-\x0D][{WHITESPACE}]*|\x20[{WHITESPACE}]+", " ")


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_duplicate_groups(
    docs_df: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return `key`, `keep_id`, `group_size`, `kept` and the content `digest` for every row.

    Rows are duplicates if their texts are equal after `normalise` (default: `single_spaced`).
    The row with the smallest ID is kept, with null IDs sorted last. Null and empty texts are
    equal. Rows with the same ID and text are counted separately and get the same result.
    Other columns are not read. The remaining options, `digest`, `salts` and `salted_digests`,
    do not affect the grouping.
    """
    return _group_by_digest(docs_df, key, text, **options).select(
        col("row.id").alias(key),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep exactly one row per group from `find_duplicate_groups`, with all columns unchanged."""
    canonical_df = (
        _group_by_digest(docs_df, key, text, **options)
        .filter("row = winner")
        .select("row")
    )
    return select_one_row_per_key(docs_df, canonical_df, key, text)


def _group_by_digest(
    docs_df: DataFrame,
    key: str,
    text: str,
    normalise: Callable[[Column], Column] = single_spaced,
    digest: Callable[[Column], Column] = sha256,
    salts: int = NUM_SALTS,
    salted_digests: int = MAX_SALTED_DIGESTS,
) -> DataFrame:
    """Return each `row` with its `digest`, its group's canonical row (`winner`) and `group_size`."""
    content_df = docs_df.select(
        row_key(key, text).alias("row"),
        normalise(coalesce_to_empty(text)).alias("content"),
    ).withColumn("digest", digest(col("content")))
    with freeing_shuffles(docs_df.sparkSession):
        digests_df = materialise(content_df.drop("content"))
        salted_df = _with_salt(content_df, digests_df, salts, salted_digests)
        duplicates_df, max_distinct_texts = materialise_and_aggregate(
            _aggregate_duplicates(salted_df), F.max("contents")
        )

    joined_df = skew_join(digests_df, duplicates_df, "digest", "left")
    if (max_distinct_texts or 1) > 1:
        # Hash collision: different texts share a digest, so regroup those rows by content.
        collisions_df = content_df.join(
            duplicates_df.filter("contents > 1"), "digest", "left_semi"
        )
        groups_df = _merge_groups(
            _to_singleton_groups(collisions_df), "digest", "content"
        )
        joined_df = joined_df.filter("contents IS NULL OR contents = 1").unionByName(
            skew_join(collisions_df, groups_df, ["digest", "content"]),
            allowMissingColumns=True,
        )
    return joined_df.select(
        "row",
        "digest",
        coalesce("winner", "row").alias("winner"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _with_salt(
    content_df: DataFrame, digests_df: DataFrame, salts: int, limit: int
) -> DataFrame:
    """Salt the `limit` most duplicated digests by partition ID; others get a null salt.

    The limit caps the broadcast size. Any other digest covers less than 1/`limit` of the rows,
    so it needs only one group and its text is left out of the second shuffle.
    """
    digest_hash = xxhash64("digest")
    counts_df = (
        digests_df.groupBy(digest_hash.alias("mark")).count().filter("count > 1")
    )
    hot_keys_df = broadcast(counts_df.orderBy(desc("count"), "mark").limit(limit))
    joined_df = content_df.join(hot_keys_df, digest_hash == col("mark"), "left")
    return joined_df.withColumn(
        "salt", when(isnotnull("mark"), spark_partition_id() % salts)
    )


def _aggregate_duplicates(salted_df: DataFrame) -> DataFrame:
    """Return `winner`, `group_size` and distinct text count (`contents`) per duplicated digest."""
    # Map-side partial aggregation is the first stage: each task emits one row per distinct text.
    per_salt_df = _merge_groups(
        _to_singleton_groups(salted_df), "digest", "salt", "content"
    )
    per_content_df = _merge_groups(
        per_salt_df, "digest", when(isnotnull("salt"), col("content"))
    )
    per_content_df = per_content_df.toDF(
        "digest", "content", "winner", "group_size", "merged"
    )
    # Unsalted groups were already fully aggregated, so any merged here have different content.
    distinct_texts = F.sum(when(isnull("content"), col("merged")).otherwise(1)).alias(
        "contents"
    )
    return (
        per_content_df.groupBy("digest")
        .agg(*_group_aggregations(), distinct_texts)
        .filter("group_size > 1")
    )


def _to_singleton_groups(df: DataFrame) -> DataFrame:
    return df.withColumns({"winner": col("row"), "group_size": lit(1)})


def _merge_groups(groups_df: DataFrame, *keys: Column | str) -> DataFrame:
    return groups_df.groupBy(*keys).agg(
        *_group_aggregations(), count("*").alias("merged")
    )


def _group_aggregations() -> list[Column]:
    canonical_row = F.min(struct(isnull("winner.id"), "winner"))["winner"]
    return [canonical_row.alias("winner"), F.sum("group_size").alias("group_size")]
