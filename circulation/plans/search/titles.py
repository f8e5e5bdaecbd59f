"""Substring search over catalogue titles.

Matching is case-insensitive, but accents and spaces are significant. In a term, % matches any text
and _ matches one code point. A null term matches nothing and an empty term matches everything.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    replace,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from circulation.functions.text import title_matches_sql
from circulation.operators.joins import skew_join
from circulation.operators.numbering import assign_ids
from circulation.operators.patterns import containment_join
from circulation.operators.rows import union_all
from circulation.sources.tables import load_table, load_tables

DEFAULT_TERM = "The"


def title_search(catalogue: DataFrame, term: str | None) -> DataFrame:
    """Return the title and year of every matching item, newest publication first."""
    return (
        catalogue.withColumn("term", lit(term).cast("string"))
        .filter(title_matches_sql("item_title", "term"))
        .select("item_title", "year_of_publication")
        .orderBy(desc("year_of_publication"), "item_title")
    )


def title_search_batch(searches: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the hit count and newest matching item for every search in the log.

    Terms and titles are deduplicated before matching, so repeated terms and titles with many
    copies add no matching work.
    """
    normalised_searches = searches.select("seq", lower("search_term").alias("term"))
    terms = normalised_searches.select("term").filter(isnotnull("term")).distinct()
    titles = _deduplicate_titles(catalogue)
    has_literal = col("term").rlike("[^%_]")
    newest_item_id = min_by("item_id", "seniority").alias("newest_item_id")
    results_by_term = (
        containment_join(terms.filter(has_literal), titles, wildcards=True)
        .groupBy("term")
        .agg(F.sum("copies").alias("hits"), newest_item_id)
        .unionByName(_match_wildcard_only_terms(terms.filter(~has_literal), titles))
    )
    return skew_join(
        normalised_searches.distinct(), results_by_term, "term", "left"
    ).select("seq", zeroifnull("hits").alias("hits"), "newest_item_id")


def _match_wildcard_only_terms(terms: DataFrame, titles: DataFrame) -> DataFrame:
    """Match each wildcard-only term to all titles with at least one character per `_` in the term.

    The window runs over one row per distinct length, in descending order.
    """
    term_min_lengths = terms.withColumn("length", length(replace("term", lit("%"))))
    sort_key = when(isnotnull("item_id"), struct("seniority", "item_id"))
    length_window = Window.orderBy(desc("length"))
    cumulative_totals = (
        union_all([titles.withColumn("length", length("text")), term_min_lengths])
        .groupBy("length")
        .agg(
            F.sum(F.sum("copies")).over(length_window).alias("hits"),
            F.min(F.min(sort_key))
            .over(length_window)["item_id"]
            .alias("newest_item_id"),
        )
    )
    return skew_join(term_min_lengths, cumulative_totals, "length").drop("length")


def _deduplicate_titles(catalogue: DataFrame) -> DataFrame:
    """Return one row per lowercased title (`text`) with its `copies` count and newest `item_id`.

    `seniority` ranks the titles newest first. Taking the minimum of a single integer allows hash
    aggregation, whereas a (year, id) struct would force Spark to sort every match.
    """
    sort_key = struct((-unix_date("year_of_publication")).alias("age"), "item_id")
    titles = catalogue.groupBy(lower("item_title").alias("text")).agg(
        count("*").alias("copies"), F.min(sort_key).alias("newest")
    )
    return assign_ids(
        titles.select("text", "copies", "newest.*"), ["age", "item_id"], "seniority"
    )


def run_title_search(
    spark: SparkSession, root: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Find catalogue items by partial title, newest publication first."""
    return title_search(load_table(spark, root, "catalogue"), term)


def run_title_search_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run all logged title searches as a single batch."""
    return title_search_batch(*load_tables(spark, root, "title_searches", "catalogue"))
