"""Common DataFrame transformations shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from circulation.functions.text import folded

# Columns that identify a value in the output of `unpivot_normalized_values`.
VALUE_KEY_COLUMNS = ["column_name", "value"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def input_files(rows: DataFrame) -> Sequence[str]:
    """Return the input file URIs of `rows`. Unlike `inputFiles`, entries are fetched on access."""
    return rows._jdf.inputFiles()


def estimate_partition_count(rows: DataFrame) -> int:
    """Return the larger of the core and input file counts, capped at the shuffle partition count."""
    spark = rows.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, len(input_files(rows)))
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition compute-heavy rows that Spark would under-partition based on their byte size."""
    return rows.repartition(max(estimate_partition_count(rows), min_tasks), *keys)


def explode_cases(
    rows: DataFrame,
    id_columns: list[Column | str],
    cases: Iterable[tuple[Column, dict]],
) -> DataFrame:
    """Emit `id_columns` and the named values for each `(condition, values)` case a row satisfies.

    Values are columns or literals. `rows` is scanned once, regardless of the number of cases.
    """
    case_structs = [
        when(
            condition,
            struct(*[lit(value).alias(name) for name, value in values.items()]),
        )
        for condition, values in cases
    ]
    exploded = rows.select(*id_columns, explode(array(*case_structs)).alias("_case"))
    return exploded.filter(isnotnull("_case")).select("*", "_case.*").drop("_case")


def unpivot_normalized_values(
    rows: DataFrame, id_columns: list[Column | str], columns: list[str]
) -> DataFrame:
    """Unpivot non-null values of `columns` to `(column_name, value)`, normalized for comparison."""
    cases = [(isnotnull(c), {"column_name": c, "value": folded(c)}) for c in columns]
    return explode_cases(rows, id_columns, cases)


def latest_per_key(rows: DataFrame, key: str, order_by: str = "seq") -> DataFrame:
    """Return the row with the highest `order_by` value for each key, preserving nulls.

    Tied rows must be identical. Uses an aggregate rather than a window, so partial aggregation
    reduces a hot key to one row before the shuffle.
    """
    value_columns = [column for column in rows.columns if column != key]
    return rows.groupBy(key).agg(
        *[max_by(column, order_by).alias(column) for column in value_columns]
    )


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge `updates` into `target` on `key`, replacing matched rows and inserting new ones."""
    unchanged = target.join(updates.select(key), key, "left_anti").select(
        target.columns
    )
    return unchanged.unionByName(updates.select(target.columns))


def top_n_per_group(
    rows: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit within every task before it shuffles, so groups may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)
