"""Data quality scorecard that validates all stored tables against all declared rules.

Cross-row rules are first reduced to their invalid values: duplicate keys, duplicates in unique
columns and orphaned foreign keys. These sets are usually small, so one more pass over each table
can evaluate every rule without shuffling its rows.
"""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from circulation.functions.rules import any_of, bad_email, bounds
from circulation.functions.text import folded
from circulation.operators.joins import flag_matches
from circulation.operators.rows import explode_cases, union_all
from circulation.schema import ID, STORED_TABLES, TEXT, Table
from circulation.sources.folders import Folder, map_concurrently
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, load_stored_tables

RULES = ("primary_key", "required", "unique", "foreign_key", "email", "bounds")
ANY_RULE = "any"


class _CrossRowRule(NamedTuple):
    """A rule that a row violates if its `value` appears in the `faulty` DataFrame."""

    name: str
    column: str
    value: Column
    faulty: DataFrame


def integrity_scorecard(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the failed row counts per table and rule, and the individual violations.

    A row counts once per rule, even if several of its columns violate it. Password hashes in the
    violations are redacted to their length.
    """
    spark = tables["loans"].sparkSession
    invalid_dfs, row_counts = zip(
        *map_concurrently(
            spark, partial(_find_invalid_rows, tables), STORED_TABLES.values()
        )
    )
    invalid_rows = union_all(invalid_dfs)
    violated_rules = array_union("violations.rule_name", array(lit(ANY_RULE)))
    failure_counts = (
        invalid_rows.withColumn("rule_name", explode(violated_rules))
        .groupBy("table_name", "rule_name")
        .agg(count("*").alias("rows_failed"), F.min("row_key").alias("first_row_key"))
    )
    table_counts = spark.createDataFrame(
        pa.table({"table_name": list(STORED_TABLES), "rows_checked": row_counts})
    )
    scorecard = (
        table_counts.withColumn("rule_name", explode(lit([*RULES, ANY_RULE])))
        .join(failure_counts, ["table_name", "rule_name"], "left")
        .fillna({"rows_failed": 0})
    )
    return scorecard, invalid_rows.select("table_name", "row_key", inline("violations"))


def _build_cross_row_rules(tables: Tables, table: Table) -> list[_CrossRowRule]:
    """Build the cross-row rules, finding all their invalid values in one scan and aggregation."""
    checks = [("primary_key", table.key, "id", col(table.key))]
    checks += [
        ("unique", column, "name", folded(column)) for column in table.unique_columns
    ]
    checks += [("foreign_key", column, "id", col(column)) for column in table.parents]
    null_defaults = {"id": lit(None).cast(ID), "name": lit(None).cast(TEXT)}
    cases = [
        (
            value.isNotNull(),
            {"column_name": column} | null_defaults | {value_column: value},
        )
        for _, column, value_column, value in checks
    ]
    parent_keys = [
        tables[parent].select(
            lit(column).alias("column_name"),
            col(STORED_TABLES[parent].key).alias("id"),
            lit(True).alias("is_parent"),
        )
        for column, parent in table.parents.items()
    ]
    is_foreign_key = col("column_name").isin(list(table.parents))
    invalid_values = materialise(
        union_all([explode_cases(tables[table.name], [], cases), *parent_keys])
        .groupBy("column_name", "id", "name")
        .agg(
            count("*").alias("rows"),
            count("is_parent" if parent_keys else "*").alias("parents"),
        )
        .filter(when(is_foreign_key, col("parents") == 0).otherwise(col("rows") > 1))
    )
    return [
        _CrossRowRule(
            name,
            column,
            value,
            invalid_values.filter(col("column_name") == column).select(value_column),
        )
        for name, column, value_column, value in checks
    ]


def _find_invalid_rows(tables: Tables, table: Table) -> tuple[DataFrame, int]:
    """Return the invalid rows with their `violations`, and the number of rows checked."""
    checks = [("primary_key", table.key, isnull(table.key))]
    checks += [("required", f.name, isnull(f.name)) for f in table.fields if f.required]
    checks += [("bounds", bound.column, bound.broken) for bound in bounds(table.fields)]
    if "email" in table.columns:
        checks.append(("email", "email", bad_email()))
    df = tables[table.name]
    for rule in _build_cross_row_rules(tables, table):
        flag_column = f"{rule.column}_is_faulty"
        invalid_values = rule.faulty.toDF("value")
        df = flag_matches(
            df.withColumn("value", rule.value), invalid_values, "value", flag_column
        )
        checks.append((rule.name, rule.column, col(flag_column)))

    def build_violation(rule: str, column: str) -> Column:
        reported_value = length(column) if column == "password_hash" else col(column)
        return struct(
            lit(rule).alias("rule_name"),
            lit(column).alias("column_name"),
            reported_value.cast("string").alias("value"),
        )

    violations = [
        when(is_violated, build_violation(rule, column))
        for rule, column, is_violated in checks
    ]
    observation = Observation()
    df = df.observe(observation, count("*").alias("rows"))
    invalid_rows = df.filter(
        any_of(is_violated for _, _, is_violated in checks)
    ).select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        array_compact(array(*violations)).alias("violations"),
    )
    return materialise(invalid_rows), observation.get["rows"]


def run_integrity_scorecard(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Validate the stored tables and report the number of rows that violate each declared rule.

    Publishes `scorecard` and `violations` to `out/integrity`.
    """

    def write(folder: Folder) -> None:
        scorecard, violations = integrity_scorecard(load_stored_tables(spark, root))
        folder.write_all(scorecard=scorecard, violations=violations)

    return publish(spark, out, "integrity", write, root=root).read("scorecard")
