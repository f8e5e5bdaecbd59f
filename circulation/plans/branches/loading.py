"""Parse a branch's export into five typed, validated tables.

Each line is parsed once into a wide DataFrame with the columns of all five tables. Cross-row
rules then operate on narrow DataFrames of rejected lines, and the wide rows are only read again
when writing the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from circulation.functions.conversions import parse_field
from circulation.functions.rules import any_of, first_reason, build_violation_conditions
from circulation.operators.constraints import find_duplicate_values
from circulation.operators.joins import skew_join
from circulation.operators.rows import (
    VALUE_KEY_COLUMNS,
    explode_cases,
    union_all,
    unpivot_normalized_values,
)
from circulation.schema import STORED_TABLES, TEXT, Table
from circulation.sources.dumps import parse_lines
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table

UNIQUE_COLUMNS = [
    column for table in STORED_TABLES.values() for column in table.unique_columns
]

# Tables with foreign keys, grouped in dependency order so that parents are validated first.
_CHILD_TABLE_LEVELS = (("loans", "overdue_fines"), ("repayments",))


def load_branch_dump(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the typed valid lines, with their key as `row_id`, and `(seq, reason)` for the rest.

    The rejection reason is the first match among 'malformed', 'type', 'required', 'bounds',
    'email', 'duplicate' (an earlier line that passed row-level validation has the same key or
    unique value) and 'orphan' (a parent row was not loaded, regardless of its position in the export).
    """
    lines = materialise(
        union_all(_parse_typed_lines(dump, table) for table in STORED_TABLES.values())
    )
    valid_lines = lines.filter(isnull("reason")).drop("reason")
    duplicates = materialise(
        _find_duplicates(valid_lines).withColumn("reason", lit("duplicate"))
    )
    rejected = reject_with_descendants(valid_lines, duplicates, "orphan")
    invalid_lines = lines.filter(isnotnull("reason")).select("seq", "reason")
    unknown_table_lines = dump.filter(
        isnull("target_table") | ~col("target_table").isin(*STORED_TABLES)
    )
    malformed = unknown_table_lines.select("seq", lit("malformed").alias("reason"))
    return valid_lines.join(rejected, "seq", "left_anti"), union_all(
        [malformed, invalid_lines, rejected]
    )


def unpivot_foreign_keys(lines: DataFrame) -> DataFrame:
    """Return one `(seq, column_name, parent_table, parent_id)` row per line and foreign key."""
    cases = [
        (
            col("target_table") == table.name,
            {"column_name": column, "parent_table": parent, "parent_id": col(column)},
        )
        for table in STORED_TABLES.values()
        for column, parent in table.parents.items()
    ]
    return explode_cases(lines, ["seq"], cases)


def reject_with_descendants(
    lines: DataFrame, rejected: DataFrame, reason: str
) -> DataFrame:
    """Extend `rejected` with the lines whose parent or grandparent is missing or rejected."""
    for child_tables in _CHILD_TABLE_LEVELS:
        parent_tables = {
            parent
            for child in child_tables
            for parent in STORED_TABLES[child].parents.values()
        }
        remaining = lines.join(rejected, "seq", "left_anti")
        parent_keys = remaining.filter(col("target_table").isin(parent_tables)).select(
            col("target_table").alias("parent_table"), col("row_id").alias("parent_id")
        )
        foreign_keys = unpivot_foreign_keys(
            remaining.filter(col("target_table").isin(*child_tables))
        )
        orphans = (
            skew_join(foreign_keys, parent_keys, parent_keys.columns, "left_anti")
            .select("seq")
            .distinct()
        )
        rejected = materialise(
            rejected.union(orphans.withColumn("reason", lit(reason)))
        )
    return rejected


def select_table_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Select the lines that target `table` and cast them to its declared schema."""
    table_lines = lines.filter(col("target_table") == table.name)
    return table_lines.select(
        *[col(field.name).cast(field.type) for field in table.fields]
    )


def _parse_typed_lines(dump: DataFrame, table: Table) -> DataFrame:
    parsed_columns = {
        field.name: parse_field(field) for field in table.fields if field.type != TEXT
    }
    parse_error_conditions = {
        "malformed": ~col("well_formed"),
        "type": any_of(
            isnotnull(f"given.{column}") & isnull(column) for column in parsed_columns
        ),
    }
    return (
        parse_lines(dump, table)
        .withColumns(parsed_columns | {"given": struct(*parsed_columns)})
        .select(
            "seq",
            "target_table",
            col(table.key).alias("row_id"),
            *table.columns,
            first_reason(
                parse_error_conditions | build_violation_conditions(table)
            ).alias("reason"),
        )
    )


def _find_duplicates(lines: DataFrame) -> DataFrame:
    primary_keys = lines.select(
        "seq",
        col("target_table").alias("column_name"),
        col("row_id").cast("string").alias("value"),
    )
    values = primary_keys.unionByName(
        unpivot_normalized_values(lines, ["seq"], UNIQUE_COLUMNS)
    )
    first_occurrences = find_duplicate_values(
        values, VALUE_KEY_COLUMNS, F.min("seq").alias("first_seq")
    )
    return (
        skew_join(values, first_occurrences, VALUE_KEY_COLUMNS)
        .filter("seq > first_seq")
        .select("seq")
        .distinct()
    )


def run_load_branch_dump(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Load a branch's export into five standalone tables and report each line's outcome.

    Publishes the five tables, `loaded_lines` and `quarantine` to `out/branch`.
    """
    dump = load_table(spark, root, "branch_dump")

    def write(folder: Folder) -> None:
        loaded, rejected = load_branch_dump(dump)
        folder.write_all(
            **{
                name: select_table_rows(loaded, table)
                for name, table in STORED_TABLES.items()
            },
            loaded_lines=loaded.select("seq", "target_table", "row_id"),
            quarantine=dump.join(rejected, "seq"),
        )

    published = publish(spark, out, "branch", write, root, ["branch_dump"])
    return union_all(
        [published.read("loaded_lines"), published.read("quarantine")]
    ).select("seq", "target_table", "row_id", "reason")
