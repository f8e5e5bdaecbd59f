"""Registration of tables, views and functions for use in Spark SQL.

Everything here is a temporary view or a SQL function. Spark inlines both into the calling query,
so they are optimised like the DataFrame reports and no Python runs per row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from circulation.functions.text import title_matches_sql
from circulation.operators.rows import union_all
from circulation.plans.reports.due import overdue_fee
from circulation.plans.reports.history import (
    HISTORY_TABLES,
    items_overdue,
    loan_history,
)
from circulation.policy import CLOSING_TIME, DUE_SOON_DAYS, OVERDUE
from circulation.sources.tables import Tables, load_stored_tables

_VIEWS = {"loan_history": loan_history, "items_overdue": items_overdue}

_SQL_FUNCTIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION total_loans(on_date DATE)
    RETURNS BIGINT
    RETURN SELECT count(*) FROM loans WHERE loan_date = total_loans.on_date
    """,
    f"""
    CREATE OR REPLACE TEMPORARY FUNCTION title_search(term STRING)
    RETURNS TABLE (item_title STRING, year_of_publication DATE)
    RETURN SELECT item_title, year_of_publication
           FROM catalogue
           WHERE {title_matches_sql("item_title", "term")}
           ORDER BY year_of_publication DESC, item_title
    """,
    f"""
    CREATE OR REPLACE TEMPORARY FUNCTION loans_due(
        on_date DATE, days_ahead INT DEFAULT {DUE_SOON_DAYS}, status STRING DEFAULT '{OVERDUE}'
    )
    RETURNS TABLE (loan_id BIGINT, item_id BIGINT, item_title STRING, loan_due_date DATE)
    RETURN SELECT loan_id, item_id, item_title, loan_due_date
           FROM loans JOIN catalogue USING (item_id)
           WHERE lower(rtrim(current_status)) = lower(rtrim(status))
             AND loan_due_date <= date_add(on_date, days_ahead)
    """,
)

_MEMBER_SUMMARY_SQL = """
    WITH history AS (SELECT member_id, count(*) AS n FROM loan_history GROUP BY member_id),
         overdue AS (SELECT member_id, count(*) AS n FROM items_overdue GROUP BY member_id),
         fees AS (SELECT member_id, sum(overdue_fee) AS total FROM loans GROUP BY member_id)
    SELECT member_id,
           history.n AS history_rows,
           coalesce(overdue.n, 0) AS overdue_rows,
           CAST(fees.total AS DECIMAL(38, 1)) AS fee_total
    FROM history JOIN fees USING (member_id) LEFT JOIN overdue USING (member_id)
"""

_LOANS_PER_DAY_SQL = """
    WITH calendar AS (
        SELECT explode(sequence(min(loan_date), max(loan_date))) AS on_date FROM loans
    )
    SELECT on_date, total_loans(on_date) AS no_of_loans FROM calendar
"""

# Sample search terms covering a plain word, wildcards, brackets, a backslash and null.
SAMPLE_TERMS = ("The", "g_rden%of", "[a-c]", "\\", None)


def read_table_or_view(
    tables: Tables, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Return all rows and columns of a table or view, adding `overdue_fee` to loans."""
    if name in _VIEWS:
        return _VIEWS[name](*[tables[table] for table in HISTORY_TABLES])
    return overdue_fee(tables[name], as_of) if name == "loans" else tables[name]


def register_tables(tables: Tables, as_of: datetime | None = None) -> None:
    """Register the tables as temporary views in this session."""
    for name in tables:
        read_table_or_view(tables, name, as_of).createOrReplaceTempView(name)


def register_views(tables: Tables, as_of: datetime | None = None) -> None:
    """Register the five tables and the two report views as temporary views in this session."""
    register_tables(tables, as_of)
    for name in _VIEWS:
        read_table_or_view(tables, name).createOrReplaceTempView(name)


def register_sql_functions(spark: SparkSession) -> None:
    """Register `total_loans(date)`, `title_search(term)` and `loans_due(date)` as SQL functions.

    They read the `loans` and `catalogue` views created by `register_tables`. Search results are
    ordered newest first, provided the calling query neither joins nor groups them.
    """
    for statement in _SQL_FUNCTIONS:
        spark.sql(statement)


def register_sql_objects(
    spark: SparkSession, root: str, as_of: datetime | None = None
) -> None:
    """Register the views and SQL functions for the tables under `root`."""
    register_views(load_stored_tables(spark, root), as_of)
    register_sql_functions(spark)


def run_scan(
    spark: SparkSession, root: str, name: str = "loans", as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Read an entire table or view, adding `overdue_fee` to loans."""
    return read_table_or_view(load_stored_tables(spark, root), name, as_of)


def run_sql_views(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Count each member's rows in both views and sum their fees using Spark SQL."""
    register_views(load_stored_tables(spark, root), as_of)
    return spark.sql(_MEMBER_SUMMARY_SQL)


def run_sql_scalar_function(spark: SparkSession, root: str) -> DataFrame:
    """Call `total_loans` in SQL for every day from the first loan to the last."""
    register_tables(load_stored_tables(spark, root, "loans", "catalogue"))
    register_sql_functions(spark)
    return spark.sql(_LOANS_PER_DAY_SQL)


def run_sql_table_function(
    spark: SparkSession,
    root: str,
    terms: Sequence[str] = SAMPLE_TERMS,
    as_of: datetime = CLOSING_TIME,
) -> DataFrame:
    """Call `title_search` for each term and `loans_due` for the `as_of` date, in SQL.

    Arguments are bound as parameters and never interpolated into the SQL text.
    """
    register_tables(load_stored_tables(spark, root, "loans", "catalogue"), as_of)
    register_sql_functions(spark)
    search_sql = """
        SELECT 'title_search' AS routine_name, CAST(:term AS STRING) AS argument,
               item_title, year_of_publication AS result_date
        FROM title_search(:term)
    """
    due_sql = """
        SELECT 'loans_due' AS routine_name, CAST(:day AS STRING) AS argument,
               item_title, loan_due_date AS result_date, loan_id
        FROM loans_due(:day)
    """
    search_results = [spark.sql(search_sql, args={"term": term}) for term in terms]
    return union_all([spark.sql(due_sql, args={"day": as_of.date()}), *search_results])
