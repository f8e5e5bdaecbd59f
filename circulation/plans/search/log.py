"""Search log analytics: search-to-loan conversion and frequent terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    date_sub,
    explode,
    inline,
    lit,
    lower,
    sequence,
    struct,
    to_date,
)

from circulation.functions.lending import days_between
from circulation.functions.text import normalise_search_term
from circulation.operators.joins import skew_join
from circulation.operators.patterns import containment_join
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table, load_tables


def search_conversion(
    searches: DataFrame, loans: DataFrame, catalogue: DataFrame, days: int = 7
) -> DataFrame:
    """For each search, find the member's first loan within `days` whose title contains the term.

    Terms are trimmed and matched literally. The date range join is rewritten as an equi-join by
    exploding each loan into one row per day of its lookback window.
    """
    join_keys = ["member_id", "day"]
    member_searches = materialise(
        searches.select(
            "seq",
            "member_id",
            to_date("searched_at").alias("day"),
            normalise_search_term("search_term").alias("term"),
        )
        .dropna()
        .distinct()
    )
    first_day, last_day = member_searches.agg(F.min("day"), F.max("day")).first()
    lookback_dates = sequence(date_sub("loan_date", days), col("loan_date"))
    loans_in_range = loans.filter(
        col("loan_date").between(first_day, date_add(lit(last_day), days))
    )
    exploded_loans = loans_in_range.withColumn("day", explode(lookback_dates))
    candidate_loans = skew_join(
        exploded_loans,
        member_searches.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    first_loans_by_title = (
        skew_join(candidate_loans, catalogue, "item_id")
        .groupBy(*join_keys, lower("item_title").alias("text"))
        .agg(F.min(struct("loan_date", "loan_id")).alias("loan"))
    )
    conversions = (
        containment_join(
            member_searches.drop("seq").distinct(), first_loans_by_title, join_keys
        )
        .groupBy(*join_keys, "term")
        .agg(F.min("loan").alias("loan"))
    )
    days_to_loan = days_between("day", "loan.loan_date")
    return skew_join(member_searches, conversions, [*join_keys, "term"], "left").select(
        "seq", "member_id", "loan.loan_id", days_to_loan.alias("days_to_loan")
    )


def approx_frequent_searches(searches: DataFrame, share: float = 0.005) -> DataFrame:
    """Return the terms that make up at least `share` of all searches, with estimated counts.

    A frequent-items sketch avoids a shuffle by term. It is sized to keep the error below
    `0.1 * share`, so all qualifying terms are reported and none with a share below `0.8 * share`.
    """
    terms = (
        searches.select("seq", normalise_search_term("search_term").alias("term"))
        .dropna()
        .distinct()
    )
    k = round(2 / share)
    top_terms = call_function("approx_top_k", col("term"), lit(k), lit(25 * k))
    return (
        terms.agg(top_terms.alias("top"), count("*").alias("total_searches"))
        .select(inline("top").alias("term", "searches_estimate"), "total_searches")
        .filter(col("searches_estimate") >= 0.9 * share * col("total_searches"))
    )


def run_search_conversion(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Report which title searches led to a loan of a matching item, within a week by default."""
    tables = load_tables(spark, root, "title_searches", "loans", "catalogue")
    return search_conversion(*tables, days)


def run_approx_frequent_searches(
    spark: SparkSession, root: str, share: float = 0.005
) -> DataFrame:
    """Find frequent title search terms and their approximate counts."""
    return approx_frequent_searches(load_table(spark, root, "title_searches"), share)
