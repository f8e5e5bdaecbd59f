"""Detect near-duplicate titles caused by typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from circulation.functions.text import folded
from circulation.operators.similarity import find_similar_texts
from circulation.sources.tables import load_table


def near_duplicate_titles(
    catalogue: DataFrame, threshold: float = 0.8, miss_rate: float = 0.003
) -> DataFrame:
    """Return pairs of distinct titles with a trigram similarity of at least `threshold`.

    Titles are grouped ignoring case and trailing spaces; `items_a` and `items_b` are the item
    counts for each title. The false negative probability for a pair is at most `miss_rate`.
    """
    title_counts = catalogue.groupBy(folded("item_title").alias("text")).count()
    return find_similar_texts(title_counts, threshold, miss_rate).select(
        col("a.text").alias("title_a"),
        col("b.text").alias("title_b"),
        "similarity",
        col("a.count").alias("items_a"),
        col("b.count").alias("items_b"),
    )


def run_near_duplicate_titles(
    spark: SparkSession, root: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate titles in the catalogue."""
    return near_duplicate_titles(load_table(spark, root, "catalogue"), threshold)
