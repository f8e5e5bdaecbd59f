"""Desk queries that list catalogue items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from circulation.functions.lending import is_book_out, is_open
from circulation.functions.text import matches_like_pattern, is_one_of
from circulation.policy import OVERDUE
from circulation.sources.tables import load_table, load_tables

_OUTPUT_COLUMNS = ("item_id", "item_title", "item_type", "current_status")


def run_items_with_status(
    spark: SparkSession, root: str, status: str = OVERDUE
) -> DataFrame:
    """List items with the given status, ignoring case and trailing spaces."""
    catalogue = load_table(spark, root, "catalogue")
    return catalogue.filter(is_one_of("current_status", status)).select(
        *_OUTPUT_COLUMNS
    )


def run_books_out(spark: SparkSession, root: str) -> DataFrame:
    """List books that are on loan or overdue and would become available on return."""
    return (
        load_table(spark, root, "catalogue")
        .filter(is_book_out())
        .select(*_OUTPUT_COLUMNS)
    )


def run_titles_like(
    spark: SparkSession, root: str, pattern: str = "the _% of %"
) -> DataFrame:
    """List items whose full title matches a case-insensitive SQL LIKE pattern."""
    is_match = matches_like_pattern("item_title", pattern)
    return (
        load_table(spark, root, "catalogue").filter(is_match).select(*_OUTPUT_COLUMNS)
    )


def run_items_never_lent(spark: SparkSession, root: str) -> DataFrame:
    """List items that have never been borrowed."""
    catalogue, loans = load_tables(spark, root, "catalogue", "loans")
    loaned_item_ids = loans.select("item_id").distinct()
    return catalogue.join(loaned_item_ids, "item_id", "left_anti").select(
        *_OUTPUT_COLUMNS
    )


def run_items_to_reshelve(spark: SparkSession, root: str) -> DataFrame:
    """List the distinct items that the loan change feed shows as returned."""
    catalogue, loan_changes = load_tables(spark, root, "catalogue", "loan_changes")
    returned_item_ids = loan_changes.filter(~is_open()).select("item_id").distinct()
    return catalogue.join(returned_item_ids, "item_id", "left_semi").select(
        *_OUTPUT_COLUMNS
    )


def run_newest_publications(spark: SparkSession, root: str) -> DataFrame:
    """List all catalogue items, sorted by publication year descending and then by title."""
    return (
        load_table(spark, root, "catalogue")
        .select("item_id", "item_title", "year_of_publication")
        .orderBy(desc("year_of_publication"), "item_title", "item_id")
    )
