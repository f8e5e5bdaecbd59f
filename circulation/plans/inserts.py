"""Insert rows into any stored table, enforcing its declared constraints.

Incoming rows have a unique `seq` and the table's columns, typed or as strings. They have no primary
key: ids are generated. An insert never modifies another table, not even an item's status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from circulation.functions.conversions import parse_field
from circulation.functions.rules import all_reasons, bad_email, bounds
from circulation.operators.claims import find_unique_conflicts, find_rejected_claims
from circulation.operators.joins import flag_matches, skew_join
from circulation.operators.numbering import assign_ids, next_id
from circulation.operators.rows import union_all, unpivot_normalized_values
from circulation.schema import (
    MONEY_RANGES,
    MONEY_TOTAL,
    STORED_TABLES,
    TEXT,
    Field,
    Table,
)
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, with_missing_columns

# Shortened column names used in rejection reasons.
_SHORT_NAMES = {
    "member_id": "member",
    "item_id": "item",
    "fine_id": "fine",
    "loan_due_date": "due_date",
    "loan_return_date": "return_date",
}


class RejectedRowsError(ValueError):
    """Raised when a strict insert violates a constraint; `rejects` holds all rejected rows."""

    def __init__(self, message: str, rejects: DataFrame):
        super().__init__(message)
        self.rejects = rejects


def validate_rows(tables: Tables, table: Table, df: DataFrame) -> DataFrame:
    """Add `typed`, a struct of the cast columns, and `reasons`, which is null for valid rows.

    `reasons` lists every row-level validation error: `X_missing`, `X_unknown` for a foreign key
    missing from its parent table, `bad_X` for an unparseable string or a malformed email, and
    `X_out_of_bounds`.
    """
    fields = table.fields[1:]
    aligned = with_missing_columns(df, fields)
    types = dict(aligned.dtypes)
    typed = [
        parse_field(f) if types[f.name] == TEXT else _widen_type(f) for f in fields
    ]
    parsed = aligned.select(
        struct("*").alias("given"),
        *[value.alias(f.name) for f, value in zip(fields, typed)],
    )
    for column, parent in table.parents.items():
        parent_keys = tables[parent].select(
            col(STORED_TABLES[parent].key).alias(column)
        )
        parsed = flag_matches(parsed, parent_keys, column, f"{column}_is_stored")
    return parsed.select(
        *[f"given.{column}" for column in df.columns],
        struct(*[col(f.name).try_cast(f.type).alias(f.name) for f in fields]).alias(
            "typed"
        ),
        all_reasons(_build_validation_checks(fields)).alias("reasons"),
    )


def split_valid(
    tables: Tables, table: Table, df: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows, cast to the schema, and the raw rejected rows with `reasons`.

    An otherwise valid row is rejected as `X_taken` if a unique column conflicts with a stored row
    or an accepted row with a lower `seq`. With `strict`, any rejection raises `RejectedRowsError`.
    """
    validated = materialise(validate_rows(tables, table, df))
    if table.unique_columns:
        valid = validated.filter(isnull("reasons")).select("seq", "typed.*")
        conflicts = find_unique_conflicts(
            valid, tables[table.name], table.unique_columns
        )
        validated = validated.join(materialise(conflicts), "seq", "left")
        validated = validated.withColumn("reasons", coalesce("reasons", "clashes"))
    rejects = validated.filter(isnotnull("reasons")).select(*df.columns, "reasons")
    if strict and (first := rejects.select("seq", "reasons").orderBy("seq").first()):
        raise RejectedRowsError(
            f"row {first.seq} cannot enter {table.name}: {first.reasons}", rejects
        )
    return validated.filter(isnull("reasons")).select("seq", "typed.*"), rejects


def append_rows(
    tables: Tables, table: Table, df: DataFrame, strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Append `df` with new ids in `seq` order; return the updated table and the rejected rows.

    By default the insert is atomic: a single invalid row raises `RejectedRowsError`.
    """
    new_rows, rejects = prepare_new_rows(tables, table, df, strict)
    return tables[table.name].unionByName(new_rows), rejects


def prepare_new_rows(
    tables: Tables, table: Table, df: DataFrame, strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return only the rows that `append_rows` would add, and the rejected rows."""
    accepted, rejects = split_valid(tables, table, df, strict)
    with_ids = assign_ids(
        accepted, ["seq"], table.key, next_id(tables[table.name], table.key)
    )
    return with_ids.select(table.columns), rejects


def append_batches(
    tables: Tables, table: Table, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert each batch atomically, in ascending `batch_id` order.

    Returns the new rows, with `seq` and `batch_id`, and the raw rows of failed batches. Failed
    rows have `reasons` if they are invalid themselves, and their batch's `outcome`: 'invalid' if
    any row is invalid, else 'taken' if a value in a unique column is duplicated within the batch,
    is already stored or was inserted by an earlier batch.
    """
    validated = materialise(validate_rows(tables, table, df))
    invalid = validated.filter(isnotnull("reasons")).select("batch_id").distinct()
    failed = [invalid.withColumn("outcome", lit("invalid"))]
    if table.unique_columns:
        valid = skew_join(validated, invalid, "batch_id", "left_anti").select(
            "batch_id", "typed.*"
        )
        conflicts = _find_conflicting_batches(
            valid, tables[table.name], table.unique_columns
        )
        failed.append(conflicts.withColumn("outcome", lit("taken")))
    with_outcome = skew_join(
        validated, materialise(union_all(failed)), "batch_id", "left"
    )
    accepted = with_outcome.filter(isnull("outcome")).select(
        "seq", "batch_id", "typed.*"
    )
    start_id = next_id(tables[table.name], table.key)
    return (
        assign_ids(accepted, ["batch_id", "seq"], table.key, start_id),
        with_outcome.filter(isnotnull("outcome")).select(
            *df.columns, "reasons", "outcome"
        ),
    )


def _widen_type(field: Field) -> Column:
    """Cast a non-string column to a type wide enough for its range check."""
    return col(field.name).try_cast(
        MONEY_TOTAL if field.type in MONEY_RANGES else field.type
    )


def _build_validation_checks(fields: tuple[Field, ...]) -> dict[str, Column]:
    def shorten(column: str) -> str:
        return _SHORT_NAMES.get(column, column)

    checks = {
        f"{shorten(f.name)}_missing": isnull(f"given.{f.name}")
        for f in fields
        if f.required
    }
    for f in fields:
        if f.parent:
            checks[f"{shorten(f.name)}_unknown"] = isnotnull(f.name) & ~col(
                f"{f.name}_is_stored"
            )
    for f in fields:
        if f.type != TEXT:
            checks[f"bad_{shorten(f.name)}"] = isnotnull(f"given.{f.name}") & isnull(
                f.name
            )
        elif f.name == "email":
            checks["bad_email"] = bad_email()
    return checks | {
        f"{shorten(b.column)}_out_of_bounds": b.broken for b in bounds(fields)
    }


def _find_conflicting_batches(
    df: DataFrame, stored: DataFrame, columns: list[str]
) -> DataFrame:
    claims = unpivot_normalized_values(df, [col("batch_id").alias("turn")], columns)
    claim_counts = materialise(claims.groupBy(claims.columns).count())
    batches_with_duplicates = claim_counts.filter("count > 1").select("turn").distinct()
    candidates = skew_join(
        claim_counts, batches_with_duplicates, "turn", "left_anti"
    ).drop("count")
    rejected = find_rejected_claims(
        candidates, unpivot_normalized_values(stored, [], columns)
    )
    return batches_with_duplicates.union(rejected.select("turn").distinct()).toDF(
        "batch_id"
    )
