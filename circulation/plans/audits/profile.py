"""Column-level data profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
)

from circulation.functions.sketches import distinct_sketch
from circulation.functions.text import utf16_width
from circulation.operators.rows import union_all
from circulation.schema import TEXT
from circulation.sources.tables import load_stored_tables


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's null count, approximate distinct count and max text width in one pass."""
    profiles = []
    for column, dtype in df.dtypes:
        max_width = (
            F.max(utf16_width(column)) if dtype == TEXT else lit(None).cast("int")
        )
        profiles.append(
            struct(
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
                max_width.alias("max_width"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def run_profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the five stored tables."""
    return union_all(
        profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in load_stored_tables(spark, root).items()
    )
