"""One audit per declared constraint, each run on the tables the constraint applies to."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from circulation.functions.rules import bounds
from circulation.operators.constraints import (
    check_bounds,
    check_email,
    check_foreign_key,
    check_unique,
)
from circulation.operators.rows import union_all
from circulation.schema import STORED_TABLES, TABLES, Table
from circulation.sources.folders import map_concurrently
from circulation.sources.tables import load_stored_tables, load_table


def _violation_location_columns(table: Table, column: str | Column) -> list[Column]:
    """Return the table name, column name and row key that locate a violation."""
    return [
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        col(table.key).alias("row_key"),
    ]


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Audit members for duplicate usernames."""
    return check_unique(
        load_table(spark, root, "members"), "username", "member_id"
    ).select(
        "member_id", "username", "holders", col("first_key").alias("first_member_id")
    )


def run_check_unique_when_present(spark: SparkSession, root: str) -> DataFrame:
    """Audit the nullable unique columns (email and ISBN) for duplicates."""
    return union_all(
        check_unique(load_table(spark, root, table.name), field.name, table.key).select(
            *_violation_location_columns(table, field.name),
            col(field.name).alias("bad_value"),
            "holders"
        )
        for table in STORED_TABLES.values()
        for field in table.fields
        if field.unique and not field.required
    )


def run_check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Audit loans, fines and repayments for foreign keys with no match in the parent table."""
    tables = load_stored_tables(spark, root)

    def find_orphans(foreign_key: tuple[Table, str]) -> DataFrame:
        table, column = foreign_key
        parent = STORED_TABLES[table.parents[column]]
        orphans = check_foreign_key(
            tables[table.name], column, tables[parent.name], parent.key
        )
        return orphans.select(
            *_violation_location_columns(table, column), col(column).alias("missing_id")
        )

    foreign_keys = [
        (table, column) for table in STORED_TABLES.values() for column in table.parents
    ]
    return union_all(map_concurrently(spark, find_orphans, foreign_keys))


def run_check_email(spark: SparkSession, root: str) -> DataFrame:
    """Audit email addresses in members, applications and edits against the declared format."""
    return union_all(
        check_email(load_table(spark, root, table.name)).select(
            *_violation_location_columns(table, "email"), "email"
        )
        for table in TABLES.values()
        if "email" in table.columns
    ).drop("column_name")


def run_check_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Audit stored values against the declared text widths, digest size and monetary ranges."""
    return union_all(
        check_bounds(
            load_table(spark, root, table.name), table.fields, [table.key]
        ).select(
            *_violation_location_columns(table, col("column_name")),
            "problem",
            "measured"
        )
        for table in STORED_TABLES.values()
        if bounds(table.fields)
    )
