"""End-of-day pipeline: apply the day's changes, write the reports and back up the tables."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from circulation.functions.text import is_one_of
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.plans.backups.snapshots import publish_snapshot, verify_snapshot
from circulation.plans.catalogue.status import release_returned_books
from circulation.plans.loans.returns import record_returns
from circulation.plans.members.patches import patch_members
from circulation.plans.members.registration import register_members, append_new_members
from circulation.plans.reports.due import (
    DEFAULT_LOAN_DATE,
    loans_due,
    overdue_fee,
    total_loans,
)
from circulation.plans.reports.history import (
    HISTORY_TABLES,
    items_overdue,
    loan_history,
)
from circulation.plans.reports.membership import (
    DEFAULT_JOINING_YEAR,
    members_joined_by,
    members_without_loans,
)
from circulation.plans.search.titles import DEFAULT_TERM, title_search
from circulation.policy import CLOSING_TIME, OVERDUE
from circulation.sources.folders import Folder, map_concurrently
from circulation.sources.outputs import (
    get_first_attempt_time,
    resolve_output_folder,
    publish,
)
from circulation.sources.scratch import materialise, scratch_scope
from circulation.sources.tables import Tables, load_stored_tables, load_tables

_INPUTS = ("member_requests", "member_patches", "loan_returns")


def apply_changes(
    tables: Tables,
    requests: DataFrame,
    patches: DataFrame,
    returns: DataFrame,
    folder: Folder,
) -> None:
    """Apply registrations, member patches and returns in sequence, then write the results."""
    new_members, rejected_requests = register_members(tables["members"], requests)
    # Materialise the new members: patching reads them three times and would repeat the id join.
    all_members = append_new_members(tables["members"], materialise(new_members))
    members, rejected_patches, _ = patch_members(all_members, patches)
    loans, changed_loans = record_returns(tables["loans"], returns)
    catalogue = release_returned_books(
        tables["catalogue"], folder.write("changed_loans", changed_loans)
    )
    folder.write_all(
        **tables
        | {"members": members, "loans": loans, "catalogue": catalogue.drop("released")},
        rejected_requests=rejected_requests,
        rejected_patches=rejected_patches,
    )


def _filter_overdue_loans_and_items(
    loans: DataFrame, catalogue: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialise the loans of items marked overdue, and those items, for reuse across reports."""
    overdue_items = catalogue.filter(is_one_of("current_status", OVERDUE))
    items = materialise(overdue_items.select("item_id", "item_title", "current_status"))
    matched_loans = skew_join(loans, items.select("item_id"), "item_id", "left_semi")
    return (
        materialise(
            matched_loans.select("loan_id", "member_id", "item_id", "loan_due_date")
        ),
        items,
    )


def build_daily_reports(
    tables: Tables, as_of: datetime, term: str, on_date: date, year: int
) -> Tables:
    loans, members, catalogue, fines = (tables[name] for name in HISTORY_TABLES)
    overdue_loans, overdue_items = _filter_overdue_loans_and_items(loans, catalogue)
    return {
        "title_search": title_search(catalogue, term),
        "loans_due": loans_due(overdue_loans, overdue_items, as_of),
        "loan_history": loan_history(loans, members, catalogue, fines),
        "items_overdue": items_overdue(overdue_loans, members, overdue_items, fines),
        "total_loans": total_loans(loans, on_date),
        "members_joined_by": members_joined_by(members, year),
        "members_without_loans": members_without_loans(members, loans),
        "overdue_fee": overdue_fee(loans, as_of),
    }


def _publish_report(
    folder: Folder, name: str, rows: DataFrame, report_params: dict
) -> dict:
    """Publish a report, counting rows on write. Read it back only if an earlier run wrote it."""
    metrics = {}

    def write_report(staging: Folder) -> None:
        observation = Observation()
        staging.write(name, rows.observe(observation, count("*").alias("row_count")))
        metrics.update(observation.get)

    report_folder = publish(
        folder.spark, folder.path, name, write_report, **report_params
    )
    row_count = metrics["row_count"] if metrics else report_folder.read(name).count()
    return {"output_name": name, "row_count": row_count}


def run_daily_close(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime | None = CLOSING_TIME,
    term: str = DEFAULT_TERM,
    on_date: date = DEFAULT_LOAN_DATE,
    year: int = DEFAULT_JOINING_YEAR,
) -> DataFrame:
    """Run the daily close and return each output's row count and backup verification result.

    Publishes `out/tables`, then `out/reports/NAME` for each report, then `out/snapshot`. An
    interrupted run resumes from the first missing output. If `as_of` is None, the time of the
    first attempt is used. `out/tables` can serve as the next day's `root` once that day's inputs
    are added to it.
    """
    output_folder = resolve_output_folder(spark, out)
    as_of = as_of or get_first_attempt_time(spark, out, "daily_close")
    inputs = load_tables(spark, root, *_INPUTS)

    def write_tables(folder: Folder) -> None:
        apply_changes(load_stored_tables(spark, root), *inputs, folder)

    tables_folder = publish(
        spark, output_folder.path, "tables", write_tables, root, _INPUTS
    )
    report_params = {"as_of": as_of, "term": term, "on_date": on_date, "year": year}
    with scratch_scope():
        reports = build_daily_reports(
            load_stored_tables(spark, tables_folder.path), **report_params
        )

        def publish_report(name: str) -> dict:
            return _publish_report(
                output_folder / "reports", name, reports[name], report_params
            )

        report_counts = map_concurrently(spark, publish_report, reports)
    backup_status = verify_snapshot(
        publish_snapshot(spark, tables_folder.path, output_folder.path)
    ).select(
        col("table_name").alias("output_name"),
        col("expected_rows").alias("row_count"),
        (col("status") == "ok").alias("verified"),
    )
    return union_all(
        [backup_status, spark.createDataFrame(pa.Table.from_pylist(report_counts))]
    )
