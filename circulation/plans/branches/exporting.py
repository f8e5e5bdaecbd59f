"""Export the stored tables in a format that another branch can load or merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from circulation.operators.rows import union_all
from circulation.plans.inserts import RejectedRowsError
from circulation.schema import BRANCH_DUMP, STORED_TABLES
from circulation.sources.dumps import to_json_payload
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import Tables, load_stored_tables


def find_subsecond_repayments(repayments: DataFrame) -> DataFrame:
    """The repayments whose time has a fraction of a second, which a line cannot express."""
    return repayments.filter(expr("extract(SECOND FROM repayment_date) % 1 != 0"))


def export_branch_dump(
    tables: Tables, lines_per_batch: int = 100, whole_seconds: bool = False
) -> DataFrame:
    """Serialise each row to one line, parent tables first. `seq` may have gaps to avoid a shuffle.

    Truncating timestamps can make two distinct payments look like a duplicate charge, so
    fractional seconds raise `RejectedRowsError` unless `whole_seconds` allows truncation.
    """
    subsecond_repayments = find_subsecond_repayments(tables["repayments"])
    if not whole_seconds and (first_row := subsecond_repayments.first()):
        raise RejectedRowsError(
            f"repayment {first_row.repayment_id} has a fraction of a second",
            subsecond_repayments,
        )
    lines = union_all(
        tables[name].select(
            lit(name).alias("target_table"), to_json_payload(table).alias("payload")
        )
        for name, table in STORED_TABLES.items()
    )
    return (
        lines.withColumn("seq", monotonically_increasing_id())
        .withColumn("batch_id", call_function("div", col("seq"), lit(lines_per_batch)))
        .select(BRANCH_DUMP.columns)
    )


def run_export_branch_dump(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    lines_per_batch: int = 100,
    whole_seconds: bool = False,
) -> DataFrame:
    """Export the five tables as JSON lines for another branch and return the lines.

    Publishes `branch_dump` to `out/export`. Fractional-second timestamps fail the job unless
    `whole_seconds` is set, which truncates them and publishes the original rows in `exact_times`.
    """
    tables = load_stored_tables(spark, root)
    options = {"lines_per_batch": lines_per_batch, "whole_seconds": whole_seconds}

    def write(folder: Folder) -> None:
        folder.write("branch_dump", export_branch_dump(tables, **options))
        if whole_seconds:
            folder.write("exact_times", find_subsecond_repayments(tables["repayments"]))

    return publish(spark, out, "export", write, root=root, **options).read(
        "branch_dump"
    )
