"""Grant loan requests in order, preventing overlapping loans of the same item.

A loan covers the half-open interval from its loan date to its return date. Only requests for
the same item depend on each other, so items are processed in parallel.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, unix_date, when

from circulation.functions.lending import is_open
from circulation.functions.rules import first_reason
from circulation.functions.text import is_one_of
from circulation.operators.joins import flag_matches, skew_join
from circulation.operators.numbering import assign_ids, next_id
from circulation.operators.rows import union_all
from circulation.operators.turns import resolve_sequentially
from circulation.plans.inserts import validate_rows
from circulation.policy import LOST_OR_REMOVED, ON_LOAN
from circulation.schema import LOANS
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, load_stored_tables, load_table

# Sentinel end day for open loans, later than any real date.
_OPEN_END_DAY = 2**31 - 1


def check_out_items(
    tables: Tables, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deduplicate requests and resolve them as if processed sequentially in `seq` order.

    Returns the granted loans with their `seq`, the rejected requests with their `outcome`, and the
    catalogue with the items of granted open loans marked as on loan. A request is rejected as
    'invalid', with `reasons`, as 'withdrawn' if its item is lost or removed, or as 'item_out'.
    Rejected requests do not block other requests.
    """
    loans = tables["loans"]
    catalogue = tables["catalogue"]
    lost = catalogue.filter(is_one_of("current_status", LOST_OR_REMOVED))
    reject_reason = first_reason(
        {"invalid": isnotnull("reasons"), "withdrawn": col("is_lost")}
    )
    validated = flag_matches(
        validate_rows(tables, LOANS, requests.distinct()), lost, "item_id", "is_lost"
    )
    validated = materialise(validated.withColumn("outcome", reject_reason))

    candidates = validated.filter(isnull("outcome")).select("seq", "typed.*")
    grantable = candidates.join(_find_grantable_requests(candidates, loans), "seq")
    granted = assign_ids(grantable, ["seq"], "loan_id", next_id(loans, "loan_id"))
    rejected = validated.join(granted, "seq", "left_anti").fillna(
        {"outcome": "item_out"}
    )
    checked_out_ids = granted.filter(is_open()).select("item_id").distinct()
    flagged = flag_matches(
        catalogue, checked_out_ids, "item_id", "is_out", repeats=False
    )
    status = when(col("is_out"), ON_LOAN).otherwise(col("current_status"))
    return (
        granted.select("seq", *LOANS.columns),
        rejected.select(*requests.columns, "reasons", "outcome"),
        flagged.withColumn("current_status", status).select(catalogue.columns),
    )


def _find_grantable_requests(requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the `seq` of each request whose item is available for the requested period.

    Among requests with the same item and start date, one can succeed only if it ends before all
    earlier ones. Stored loans are reduced to the longest per item and start date. The rows a task
    processes per item are therefore bounded by the date range, however skewed the item is.
    """
    period = {
        "start": unix_date("loan_date"),
        "end": coalesce(unix_date("loan_return_date"), lit(_OPEN_END_DAY)),
    }
    requests, loans = (df.withColumns(period) for df in (requests, loans))
    has_duration = col("start") < col("end")
    shortest_first_window = Window.partitionBy("item_id", "start").orderBy("end")
    candidates = materialise(
        requests.filter(has_duration)
        .groupBy("item_id", "start", "end")
        .agg(F.min("seq").alias("turn"))
        .withColumn("first_turn", F.min("turn").over(shortest_first_window))
        .filter("turn = first_turn")
        .drop("first_turn")
    )
    earliest_starts = candidates.groupBy("item_id").agg(
        F.min("start").alias("wanted_from")
    )
    stored = (
        skew_join(loans.filter(has_duration), earliest_starts, "item_id")
        .filter(col("end") > col("wanted_from"))
        .groupBy("item_id", "start")
        .agg(F.max("end").alias("end"))
    )
    by_item = union_all([candidates, stored]).withColumnRenamed("item_id", "component")
    granted = (
        resolve_sequentially(by_item, _resolve_item_requests)
        .filter(isnull("refusal"))
        .select("turn")
    )
    return requests.filter(~has_duration).select("seq").union(granted)


def _resolve_item_requests(periods: Iterable[dict]) -> Iterator[tuple[int, str | None]]:
    """Grant or reject one item's requests. Stored loans have a null `turn`, so they sort first."""
    # Sorted, alternating checkout and return days: the item is on loan after an odd number of them.
    boundaries: list[int] = []
    for period in periods:
        start, end = period["start"], period["end"]
        lo = bisect_right(boundaries, start)
        hi = bisect_right(boundaries, end - 1)
        is_available = lo == hi and lo % 2 == 0
        if is_available or period["turn"] is None:
            boundaries[lo:hi] = [start] * (lo % 2 == 0) + [end] * (hi % 2 == 0)
        if period["turn"] is not None:
            yield period["turn"], None if is_available else "item_out"


def run_check_out_items(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Grant incoming loan requests for available items and return every request's outcome.

    Publishes the updated `loans` and `catalogue`, and the `granted` and `refused` requests as
    `out/checkouts`.
    """
    tables = load_stored_tables(spark, root, "loans", "members", "catalogue")

    def write(folder: Folder) -> None:
        granted, rejected, items = check_out_items(
            tables, load_table(spark, root, "loan_intake")
        )
        new_loans = granted.select(LOANS.columns)
        folder.write_all(
            added_loans=new_loans, catalogue=items, granted=granted, refused=rejected
        )

    output = publish(spark, out, "checkouts", write, root, ["loan_intake"])
    granted = output.read("granted").select("seq", "item_id", "loan_id")
    rejected = output.read("refused").select("seq", "item_id", "outcome")
    outcomes = union_all([granted, rejected]).fillna({"outcome": "granted"})
    status = when(col("outcome") != "invalid", col("current_status"))
    return skew_join(outcomes, output.read("catalogue"), "item_id", "left").select(
        "seq", "item_id", "outcome", "loan_id", status.alias("current_status")
    )
