"""Write off items that members report as lost at a desk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from circulation.functions.text import is_one_of
from circulation.operators.joins import skew_join
from circulation.policy import LOST_OR_REMOVED
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_tables

_LOSS_COLUMNS = ("current_status", "date_lost_or_removed")


def get_loss_entries(journal: DataFrame) -> DataFrame:
    """Return the journal's loss entries, deduplicated to handle redelivery."""
    return journal.filter("entry_kind = 'loss'").distinct()


def classify_losses(catalogue: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per reported item with its `reports` count, first report and `outcome`.

    An item is 'written_off' as of the date of its first report, unless it is 'unknown' or
    'already_lost'. The returned status and loss date reflect any write-off.
    """
    first_report = F.min(struct("entered_at", "seq", "member_id"))
    reported_items = (
        entries.filter(isnotnull("item_id"))
        .groupBy("item_id")
        .agg(count("*").alias("reports"), first_report.alias("first"))
    )
    existing_items = catalogue.select(
        "item_id", *_LOSS_COLUMNS, lit(True).alias("is_stored")
    )
    outcome = (
        when(isnull("is_stored"), "unknown")
        .when(is_one_of("current_status", LOST_OR_REMOVED), "already_lost")
        .otherwise("written_off")
    )
    write_off_values = (lit(LOST_OR_REMOVED), to_date("first.entered_at"))
    return reported_items.join(existing_items, "item_id", "left").select(
        "item_id",
        "reports",
        col("first.seq").alias("report_seq"),
        "first.member_id",
        outcome.alias("outcome"),
        *[
            when(outcome == "written_off", value).otherwise(col(column)).alias(column)
            for column, value in zip(_LOSS_COLUMNS, write_off_values)
        ],
    )


def record_losses(catalogue: DataFrame, losses: DataFrame) -> DataFrame:
    """Apply the write-offs from `classify_losses` to the catalogue."""
    write_offs = losses.filter("outcome = 'written_off'").select(
        "item_id", struct(*_LOSS_COLUMNS).alias("loss")
    )
    return (
        catalogue.join(write_offs, "item_id", "left")
        .withColumns(
            {column: coalesce(f"loss.{column}", column) for column in _LOSS_COLUMNS}
        )
        .select(catalogue.columns)
    )


def publish_losses(spark: SparkSession, root: str, out: str | None) -> Folder:
    """Publish `catalogue`, `losses` and `quarantine` to `out/recorded_losses`."""
    catalogue, journal = load_tables(spark, root, "catalogue", "desk_journal")

    def write_outputs(folder: Folder) -> None:
        entries = get_loss_entries(journal)
        losses = folder.write("losses", classify_losses(catalogue, entries))
        matched_losses = losses.filter("outcome != 'unknown'")
        unmatched_entries = skew_join(
            entries, matched_losses, "item_id", "left_anti"
        ).select(journal.columns)
        folder.write_all(
            catalogue=record_losses(catalogue, losses), quarantine=unmatched_entries
        )

    return publish(spark, out, "recorded_losses", write_outputs, root, ["desk_journal"])


def run_record_losses(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write off items reported as lost and return the outcome for each.

    Publishes `catalogue`, `losses` and `quarantine` (reports with no matching catalogue item) to
    `out/recorded_losses`. Loans and fines are not modified.
    """
    return publish_losses(spark, root, out).read("losses")
