"""Move former members and their dependent rows from the active tables to archive tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from circulation.functions.lending import is_open, today
from circulation.operators.joins import flag_matches, skew_join
from circulation.operators.rows import union_all
from circulation.policy import CLOSING_TIME
from circulation.schema import STORED_TABLES
from circulation.sources.folders import Folder, map_concurrently
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, load_stored_tables

ARCHIVED_TABLES = ("members", "loans", "overdue_fines", "repayments")


def archive_former_members(
    tables: Tables, as_of: datetime | None = None, months: int = 12
) -> Tables:
    """Add an `archived` flag to each table in `ARCHIVED_TABLES`.

    Members are archived if they left at least `months` ago and have no open loans or nonzero fine
    balances. Archiving cascades to their loans, fines and repayments to avoid orphaned rows.
    """
    members, loans, fines, repayments = (tables[name] for name in ARCHIVED_TABLES)
    outstanding = [loans.filter(is_open()), fines.filter("fines_outstanding != 0")]
    blocked_ids = union_all(df.select("member_id") for df in outstanding).distinct()
    candidates = members.filter(col("date_left") <= add_months(today(as_of), -months))
    eligible_ids = materialise(
        candidates.select("member_id").join(blocked_ids, "member_id", "left_anti")
    )
    fine_ids = materialise(
        skew_join(fines, eligible_ids, "member_id").select("fine_id")
    )
    return {
        "members": flag_matches(
            members, eligible_ids, "member_id", "archived", repeats=False
        ),
        "loans": flag_matches(loans, eligible_ids, "member_id", "archived"),
        "overdue_fines": flag_matches(
            fines, fine_ids, "fine_id", "archived", repeats=False
        ),
        "repayments": flag_matches(repayments, fine_ids, "fine_id", "archived"),
    }


def run_archive_former_members(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime = CLOSING_TIME,
    months: int = 12,
) -> DataFrame:
    """Archive former members who owe nothing and list every archived row.

    Publishes the four active tables and an `archived_TABLE` for each as `out/archive`.
    """

    def write(folder: Folder) -> None:
        flagged = archive_former_members(
            load_stored_tables(spark, root, *ARCHIVED_TABLES), as_of, months
        )

        def split_table(name: str) -> None:
            columns = STORED_TABLES[name].columns
            folder.write_split(
                flagged[name], col("archived"), columns, f"archived_{name}", name
            )

        map_concurrently(spark, split_table, flagged)

    output = publish(
        spark, out, "archive", write, root=root, as_of=as_of, months=months
    )
    archived = {name: output.read(f"archived_{name}") for name in ARCHIVED_TABLES}
    archived["repayments"] = skew_join(
        archived["repayments"], archived["overdue_fines"], "fine_id"
    )
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            col(STORED_TABLES[name].key).alias("row_key"),
            "member_id",
        )
        for name, df in archived.items()
    )
