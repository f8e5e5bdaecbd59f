"""Period-end close pipeline, in which each stage reads the previous stage's output tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from circulation.plans.catalogue.losses import publish_losses
from circulation.plans.fines.charging import (
    publish_accrued_fines,
    publish_posted_repayments,
)
from circulation.plans.fines.entries import publish_fines_and_repayments
from circulation.plans.loans.changes import publish_merged_loans
from circulation.plans.reports.history import (
    HISTORY_TABLES,
    items_overdue,
    loan_history,
)
from circulation.plans.reports.membership import member_statements
from circulation.policy import PERIOD_END
from circulation.sources.folders import Folder
from circulation.sources.outputs import (
    get_first_attempt_time,
    resolve_output_folder,
    publish,
)
from circulation.sources.tables import Tables, load_stored_tables

_STAGES = (
    publish_merged_loans,
    publish_losses,
    publish_fines_and_repayments,
    publish_posted_repayments,
)


def close_accounts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime | None = None,
) -> tuple[Folder, Folder]:
    """Run all stages and return the output folders for the final tables and the reports.

    `as_of` defaults to the time of the first attempt in `out`. Each stage publishes its modified
    tables and quarantined rows to its own folder, which becomes the next stage's root. An
    interrupted run resumes at the first unpublished stage. The last stage, `out/accrued_fines`,
    publishes all five final tables atomically.
    """
    as_of = as_of or get_first_attempt_time(spark, out, "accounts_close")
    out = resolve_output_folder(spark, out).path
    for stage in _STAGES:
        root = stage(spark, root, out).path
    final_folder = publish_accrued_fines(spark, root, out, as_of)

    def write(folder: Folder) -> None:
        _write_reports(load_stored_tables(spark, final_folder.path), as_of, folder)

    return final_folder, publish(
        spark, out, "statements", write, final_folder.path, as_of=as_of
    )


def _write_reports(tables: Tables, as_of: datetime, folder: Folder) -> None:
    loans, members, _, fines = inputs = [tables[name] for name in HISTORY_TABLES]
    folder.write_all(
        loan_history=loan_history(*inputs), items_overdue=items_overdue(*inputs)
    )
    statements = member_statements(members, loans, fines, tables["repayments"], as_of)
    for report, column in (
        ("loan_history", "history_rows"),
        ("items_overdue", "overdue_rows"),
    ):
        counts = folder.read(report).groupBy("member_id").agg(count("*").alias(column))
        statements = statements.join(counts, "member_id", "left").fillna({column: 0})
    folder.write("member_statements", statements)


def run_accounts_close(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime | None = PERIOD_END,
) -> DataFrame:
    """Close an accounting period and return every member's statement.

    Merges loan changes and releases books, records losses, inserts new fines and repayments,
    posts the repayments and accrues fines. The final tables are in `out/accrued_fines`.
    `member_statements`, `loan_history` and `items_overdue` are published to `out/statements`.
    """
    _, reports = close_accounts(spark, root, out, as_of)
    return reports.read("member_statements")
