"""Merge a branch's rows into the stored tables, assigning new surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from circulation.operators.joins import skew_join
from circulation.operators.numbering import next_id
from circulation.operators.rows import (
    VALUE_KEY_COLUMNS,
    union_all,
    unpivot_normalized_values,
)
from circulation.operators.running import position, with_running_aggregates
from circulation.plans.branches.loading import (
    UNIQUE_COLUMNS,
    load_branch_dump,
    unpivot_foreign_keys,
    reject_with_descendants,
    select_table_rows,
)
from circulation.plans.inserts import append_batches
from circulation.schema import CATALOGUE, STORED_TABLES, Table
from circulation.sources.dumps import parse_lines
from circulation.sources.folders import Folder, map_concurrently
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, load_stored_tables, load_table

_FOREIGN_KEYS = ("member_id", "item_id", "fine_id")


def merge_branch_dump(
    tables: Tables, loaded: DataFrame
) -> tuple[Tables, DataFrame, DataFrame]:
    """Insert the lines from `load_branch_dump`, preserving referential integrity.

    A line is rejected as 'taken' if one of its unique values is already stored, and its
    descendants are rejected as 'parent_rejected'. Returns the merged tables, the mapping from old
    to new ids, and `(seq, reason)` for the rejected lines.
    """
    existing_values = union_all(
        unpivot_normalized_values(tables[name], [], table.unique_columns)
        for name, table in STORED_TABLES.items()
        if table.unique_columns
    )
    conflicts = unpivot_normalized_values(loaded, ["seq"], UNIQUE_COLUMNS).join(
        existing_values.distinct(), VALUE_KEY_COLUMNS
    )
    unique_violations = materialise(
        conflicts.select("seq", lit("taken").alias("reason")).distinct()
    )
    rejected = reject_with_descendants(loaded, unique_violations, "parent_rejected")
    id_map = materialise(
        _build_id_map(tables, loaded.join(rejected, "seq", "left_anti"))
    )
    merged_tables = {
        name: tables[name].unionByName(_remap_ids(loaded, id_map, table))
        for name, table in STORED_TABLES.items()
    }
    return merged_tables, id_map, rejected


def _build_id_map(tables: Tables, accepted: DataFrame) -> DataFrame:
    """Map each line to its new keys, continuing each table's id sequence in `seq` order."""
    start_ids = map_concurrently(
        accepted.sparkSession,
        lambda table: next_id(tables[table.name], table.key),
        STORED_TABLES.values(),
    )
    start_id = coalesce(
        *[
            when(col("target_table") == name, start)
            for name, start in zip(STORED_TABLES, start_ids)
        ]
    )
    old_keys = accepted.select("seq", "target_table", col("row_id").alias("old_id"))
    id_map = with_running_aggregates(
        old_keys, ["target_table"], ["seq"], new_id=position()
    )
    id_map = id_map.withColumn("new_id", col("new_id") + start_id - 1)
    parent_id_map = id_map.select("target_table", "old_id", "new_id").toDF(
        "parent_table", "parent_id", "id"
    )
    foreign_key_aggs = [
        F.max(when(col("column_name") == column, col("id"))).alias(f"new_{column}")
        for column in _FOREIGN_KEYS
    ]
    resolved_foreign_keys = skew_join(
        unpivot_foreign_keys(accepted), parent_id_map, ["parent_table", "parent_id"]
    )
    return id_map.join(
        resolved_foreign_keys.groupBy("seq").agg(*foreign_key_aggs), "seq", "left"
    )


def _remap_ids(loaded: DataFrame, id_map: DataFrame, table: Table) -> DataFrame:
    new_ids = {table.key: col("new_id")} | {c: col(f"new_{c}") for c in table.parents}
    return select_table_rows(
        loaded.join(id_map, ["seq", "target_table"]).withColumns(new_ids), table
    )


def run_merge_branch_dump(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Merge a branch's export into the stored tables and report each loadable line's new ids.

    Publishes the five merged tables, `id_map` and `quarantine` to `out/merged_branch`. The
    quarantine also contains the lines that failed to load, which have a null `old_id`.
    """
    dump = load_table(spark, root, "branch_dump")

    def write(folder: Folder) -> None:
        loaded, load_rejects = load_branch_dump(dump)
        merged_tables, id_map, rejected = merge_branch_dump(
            load_stored_tables(spark, root), loaded
        )
        merge_rejects = rejected.join(
            loaded.select("seq", col("row_id").alias("old_id")), "seq"
        )
        quarantine = dump.join(union_all([merge_rejects, load_rejects]), "seq")
        folder.write_all(**merged_tables, id_map=id_map, quarantine=quarantine)

    published = publish(spark, out, "merged_branch", write, root, ["branch_dump"])
    merge_rejects = (
        published.read("quarantine")
        .filter(isnotnull("old_id"))
        .drop("batch_id", "payload")
    )
    return union_all([published.read("id_map"), merge_rejects])


def run_append_catalogue_batches(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Insert the export's catalogue items in atomic batches and report each line's outcome.

    Publishes the updated `catalogue`, the `appended` rows and the `quarantine` of failed
    batches to `out/catalogue_batches`.
    """
    tables = load_stored_tables(spark, root, "catalogue")
    dump = load_table(spark, root, "branch_dump")

    def write(folder: Folder) -> None:
        # A malformed line parses to all nulls, so it fails the required-field check.
        items = parse_lines(dump, CATALOGUE, CATALOGUE.fields[1:])
        appended, failed = append_batches(tables, CATALOGUE, items)
        catalogue = tables["catalogue"].unionByName(appended.select(CATALOGUE.columns))
        quarantine = failed.select(*dump.columns, "well_formed", "reasons", "outcome")
        folder.write_all(catalogue=catalogue, appended=appended, quarantine=quarantine)

    published = publish(spark, out, "catalogue_batches", write, root, ["branch_dump"])
    appended = published.read("appended").withColumn("outcome", lit("appended"))
    failed = published.read("quarantine").replace("taken", "isbn_taken", "outcome")
    return union_all([appended, failed]).select(
        "seq", "batch_id", "outcome", "item_id", "item_title", "year_of_publication"
    )
