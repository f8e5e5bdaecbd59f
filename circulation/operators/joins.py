"""Skew-tolerant equi-joins that distribute the rows of a hot key across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
    zeroifnull,
)

from circulation.operators.rows import estimate_partition_count
from circulation.sources.scratch import materialise

PAIRS_PER_TILE = 1_000_000
MAX_TILED_KEYS = 100_000
FANOUT_THRESHOLD = 64
FILTER_WORDS = 2**19


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | list[str], how="inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a hot key of `rows`.

    Spark only splits a skewed join if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. The optimisation is silently skipped next to an
    aggregation or another join on the same key. Adding a hash of the key to the join keys matches
    the same rows, but gives this join its own shuffles. A side that Spark measures as small is
    still broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    if any(rows.schema[key].dataType != other.schema[key].dataType for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to hash alike"
        )
    key_hash = F.hash(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def flag_matches(
    rows: DataFrame, keys: DataFrame, on: str, flag_column: str, repeats: bool = True
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's join key `on` exists in `keys`.

    The join key must be unique in `keys`. Pass `repeats=False` if it is also unique in `rows`:
    there can be no skew, so a plain join saves a shuffle.
    """
    flagged_keys = keys.select(on, lit(True).alias(flag_column))
    joined = (
        skew_join(rows, flagged_keys, on, "left")
        if repeats
        else rows.join(flagged_keys, on, "left")
    )
    return joined.withColumn(flag_column, isnotnull(flag_column))


def split_by_filter(
    rows: DataFrame, keys: DataFrame, on: str, words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose join key may exist in `keys` and definite non-matches.

    Only the former need a join, and `rows` is not shuffled to find them. The keys are broadcast
    as a Bloom filter of at most `words` rows. Too many keys only raise the false positive rate.
    """
    key_hash = xxhash64(col(on).cast(keys.schema[on].dataType))
    word_index = pmod(shiftright(key_hash, 12), lit(words))
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), bits.bitwiseAND(63).cast("int")
        )
        for bits in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialise(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_contain = zeroifnull("_bits").bitwiseAND(mask) == mask
    candidates, unmatched = (
        probed.filter(condition).select(rows.columns)
        for condition in (might_contain, ~might_contain)
    )
    return candidates, unmatched


def has_high_fanout(rows: DataFrame, key: str) -> bool:
    """Return whether any key has over `FANOUT_THRESHOLD` rows, which would inflate a join's output."""
    return (
        not rows.groupBy(key).count().filter(col("count") > FANOUT_THRESHOLD).isEmpty()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    pairs_per_tile: int = PAIRS_PER_TILE,
    split_by: tuple[str, ...] = (),
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to balance tasks by output row count.

    AQE detects skew from input bytes, so it misses a key whose few rows produce many matches.
    This join counts both sides first. The matches of a hot key form a grid, which is split into
    tiles that go to different tasks. The list of hot keys is broadcast and therefore limited to
    the top `MAX_TILED_KEYS`; any other key is joined unsalted, and accounts for less than
    `1 / MAX_TILED_KEYS` of all matches. Both sides are read twice. A row's salt is a hash of its
    columns in `split_by`. If it has none, all columns are hashed, which prevents column pruning.
    """
    partition_count = max(
        estimate_partition_count(left), estimate_partition_count(right)
    )
    left_count = col("_left_rows").cast("double")
    right_count = col("_right_rows")
    tile_count = least(
        ceil(left_count * right_count / pairs_per_tile), lit(4 * partition_count)
    )
    left_buckets = least(ceil(sqrt(tile_count * left_count / right_count)), tile_count)
    hot_keys = broadcast(
        left.groupBy(on)
        .agg(count("*").alias("_left_rows"))
        .join(right.groupBy(on).agg(count("*").alias("_right_rows")).hint("merge"), on)
        .filter(left_count * right_count > pairs_per_tile)
        .orderBy(desc(left_count * right_count), *on)
        .limit(MAX_TILED_KEYS)
        .select(
            *on,
            left_buckets.alias("_down"),
            ceil(tile_count / left_buckets).alias("_across"),
        )
    )
    salted_keys = [*on, "_down", "_across"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        one = lit(1).cast("bigint")
        hash_columns = [
            column for column in df.columns if column in split_by
        ] or df.columns
        return (
            df.join(hot_keys, on, "left")
            .withColumn(
                salt_column,
                pmod(xxhash64(*hash_columns), coalesce(salt_column, one)) + 1,
            )
            .withColumn(
                replica_column, explode(sequence(one, coalesce(replica_column, one)))
            )
            .repartition(partition_count, *salted_keys)
        )

    return (
        salt_and_replicate(left, salt_column="_down", replica_column="_across")
        .join(
            salt_and_replicate(
                right, salt_column="_across", replica_column="_down"
            ).hint("merge"),
            salted_keys,
        )
        .drop("_down", "_across")
    )
