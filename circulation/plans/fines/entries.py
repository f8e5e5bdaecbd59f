"""Insert fines and repayments from the desk journal. A batch may contain both entry kinds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from circulation.functions.rules import first_reason
from circulation.operators.joins import flag_matches
from circulation.operators.numbering import assign_ids, next_id
from circulation.operators.rows import union_all
from circulation.plans.inserts import RejectedRowsError, validate_rows
from circulation.schema import OVERDUE_FINES, REPAYMENTS
from circulation.sources.folders import Folder, map_concurrently
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, load_stored_tables, load_table

# Maps each entry kind to its target table and the SQL expressions that populate its columns.
_ENTRY_KINDS = {
    "fine": (
        OVERDUE_FINES,
        (
            "amount AS total_overdue_fine",
            "0 AS fines_paid",
            "amount AS fines_outstanding",
        ),
    ),
    "repayment": (
        REPAYMENTS,
        ("entered_at AS repayment_date", "amount AS amount_repaid"),
    ),
}
# Maps each rule to its validation error suffix, in order of reporting priority.
_RULES = {"required": "_missing", "bounds": "_out_of_bounds", "orphan": "_unknown"}


def append_fines_and_repayments(
    tables: Tables, journal: DataFrame, strict: bool = False
) -> tuple[Tables, DataFrame]:
    """Return the new rows for both tables, and every fine and repayment entry with its outcome.

    Each entry gets either a `new_id`, consecutive per table in batch order, or a `reason`:
    'required', 'bounds', 'orphan' if its member or fine did not already exist, or 'batch_failed'
    if another entry in its batch is invalid. With `strict`, any invalid entry raises
    `RejectedRowsError` instead. Redelivered entries are deduplicated.
    """
    spark = journal.sparkSession

    def validate_entries(kind: str) -> DataFrame:
        table, column_exprs = _ENTRY_KINDS[kind]
        entries = (
            journal.filter(col("entry_kind") == kind)
            .distinct()
            .selectExpr("*", *column_exprs)
        )
        violations = {
            rule: col("reasons").contains(suffix) for rule, suffix in _RULES.items()
        }
        validated = validate_rows(tables, table, entries).withColumn(
            "reason", first_reason(violations)
        )
        return materialise(validated.select(*journal.columns, "typed", "reason"))

    entries_by_kind = dict(
        zip(_ENTRY_KINDS, map_concurrently(spark, validate_entries, _ENTRY_KINDS))
    )
    invalid_entries = union_all(
        df.drop("typed") for df in entries_by_kind.values()
    ).filter(isnotnull("reason"))
    if strict and (first := invalid_entries.orderBy("seq").first()):
        raise RejectedRowsError(
            f"{first.entry_kind} {first.seq} is refused: {first.reason}",
            invalid_entries,
        )
    failed_batches = materialise(invalid_entries.select("batch_id").distinct())

    def assign_outcomes(kind: str) -> tuple[DataFrame, DataFrame]:
        table, _ = _ENTRY_KINDS[kind]
        entries = flag_matches(
            entries_by_kind[kind], failed_batches, "batch_id", "failed"
        )
        start_id = next_id(tables[table.name], table.key)
        inserted = assign_ids(
            entries.filter("NOT failed"), ["batch_id", "seq"], "new_id", start_id
        )
        rejected = entries.filter("failed").fillna({"reason": "batch_failed"})
        outcomes = union_all([inserted, rejected]).select(
            *journal.columns, "new_id", "reason"
        )
        return inserted.select(col("new_id").alias(table.key), "typed.*"), outcomes

    new_rows, outcomes = zip(*map_concurrently(spark, assign_outcomes, _ENTRY_KINDS))
    return {
        table.name: df for (table, _), df in zip(_ENTRY_KINDS.values(), new_rows)
    }, union_all(outcomes)


def publish_fines_and_repayments(
    spark: SparkSession, root: str, out: str | None, strict: bool = False
) -> Folder:
    """Publish both updated tables, the `inserted` entries and `quarantine` to `out/entries`."""
    tables = load_stored_tables(spark, root, "members", "overdue_fines", "repayments")
    journal = load_table(spark, root, "desk_journal")

    def write_outputs(folder: Folder) -> None:
        new_rows, outcomes = append_fines_and_repayments(tables, journal, strict)
        folder.write_all(
            **{f"added_{name}": df for name, df in new_rows.items()},
            inserted=outcomes.filter(isnull("reason")),
            quarantine=outcomes.filter(isnotnull("reason")),
        )

    return publish(
        spark, out, "entries", write_outputs, root, ["desk_journal"], strict=strict
    )


def run_append_fines_and_repayments(
    spark: SparkSession, root: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert desk fines and repayments atomically per batch and return each entry's outcome.

    Publishes `overdue_fines`, `repayments`, the `inserted` entries and `quarantine` (failed
    batches) to `out/entries`. With `strict`, any invalid entry fails the job before publishing.
    """
    output_folder = publish_fines_and_repayments(spark, root, out, strict)
    parent_id = when(col("entry_kind") == "fine", col("member_id")).otherwise(
        col("fine_id")
    )
    return union_all(
        [output_folder.read("inserted"), output_folder.read("quarantine")]
    ).select(
        "seq",
        "batch_id",
        "entry_kind",
        parent_id.alias("parent_id"),
        "amount",
        "new_id",
        "reason",
    )
