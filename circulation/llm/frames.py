"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

# Word delimiters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def coalesce_to_empty(text_col: str) -> Column:
    return coalesce(col(text_col), lit(""))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    existing = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any column of the same name.

    The struct is wrapped in a generator, which blocks predicate pushdown. It is therefore
    evaluated once per row, however many of its fields are filtered on or selected later.
    """
    temp_col = get_unused_column_name(df)
    exploded = df.withColumn(temp_col, explode(array(struct)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def filter_by_struct(
    df: DataFrame, struct: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Filter `df` on `predicate(struct)`, evaluating `struct` once per row."""
    temp_col = get_unused_column_name(df)
    return (
        df.withColumn(temp_col, explode(array(struct)))
        .filter(predicate(col(temp_col)))
        .drop(temp_col)
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated.

    The key is null-safe in joins because struct comparison treats null fields as equal.
    """
    return F.struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def select_one_row_per_key(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one unmodified row of `docs` for each `row_key` in the single column of `keys`."""
    join_key = get_unused_column_name(docs)
    matched = docs.withColumn(join_key, row_key(id_col, text_col)).join(
        keys.toDF(join_key), join_key, "left_semi"
    )
    return matched.dropDuplicates([join_key]).drop(join_key)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for steps that materialise their results and so never reuse shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
