"""Database constraint checks. Each returns the violating rows, so an empty result is a pass."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from circulation.functions.conversions import to_id
from circulation.functions.rules import any_of, bad_email, bounds, first_reason
from circulation.functions.text import folded
from circulation.operators.joins import skew_join
from circulation.operators.rows import explode_cases
from circulation.schema import MONEY, TEXT, Field
from circulation.sources.scratch import materialise


def find_duplicate_values(
    df: DataFrame, columns: list[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicated non-null values of `columns`, with their row count as `holders`.

    Unlike a window, counting and joining back partially aggregates a hot key before the shuffle.
    """
    non_null = df.filter(~any_of(isnull(column) for column in columns))
    value_counts = non_null.groupBy(columns).agg(
        count("*").alias("holders"), *aggregates
    )
    return value_counts.filter("holders > 1")


def check_primary_key(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return rows whose key is 'missing', 'invalid' as text, or 'repeated' across `holders` rows.

    String keys are compared as numbers. Uniqueness is checked per group of the `within` columns.
    """
    numeric_key = to_id(col(key)) if dict(df.dtypes)[key] == TEXT else col(key)
    keyed = df.withColumn("_number", numeric_key)
    join_keys = [*within, "_number"]
    null_checks = {"missing": isnull(key), "invalid": isnull("_number")}
    violation = first_reason(null_checks | {"repeated": isnotnull("holders")})
    return (
        skew_join(keyed, find_duplicate_values(keyed, join_keys), join_keys, "left")
        .select(*df.columns, violation.alias("problem"), "holders")
        .filter(isnotnull("problem"))
    )


def check_unique(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return rows with a duplicate non-null value, ignoring case and trailing spaces.

    Adds each value's row count as `holders` and its minimum key as `first_key`.
    """
    keyed = df.withColumn("_value", folded(column))
    duplicates = find_duplicate_values(keyed, ["_value"], F.min(key).alias("first_key"))
    return skew_join(keyed, duplicates, "_value").drop("_value")


def find_orphaned_ids(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct non-null values of `foreign_key` with no match in the parent table."""
    ids = child.select(foreign_key).dropna().distinct()
    return ids.join(
        parent.select(col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
    )


def check_foreign_key(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose non-null `foreign_key` has no match in the parent table.

    Only distinct ids are joined to the parent. If few are orphaned, child rows are not shuffled.
    """
    orphaned_ids = materialise(
        find_orphaned_ids(child, foreign_key, parent, parent_key)
    )
    return skew_join(child, orphaned_ids, foreign_key, "left_semi")


def check_not_null(
    df: DataFrame, columns: Iterable[str], keep_columns: list[str]
) -> DataFrame:
    """Return one row of `keep_columns` and `column_name` per null. Empty strings are not null."""
    return explode_cases(
        df, keep_columns, [(isnull(c), {"column_name": c}) for c in columns]
    )


def check_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Return rows whose email address is present but does not match the expected format."""
    return df.filter(bad_email(column))


def check_bounds(
    df: DataFrame, fields: Iterable[Field], keep_columns: list[Column | str]
) -> DataFrame:
    """Return `keep_columns`, `column_name`, `problem` and `measured` per out-of-bounds value."""
    cases = [
        (
            b.broken,
            {
                "column_name": b.column,
                "problem": b.kind,
                "measured": b.measured.cast(MONEY),
            },
        )
        for b in bounds(fields)
    ]
    return explode_cases(df, keep_columns, cases)
