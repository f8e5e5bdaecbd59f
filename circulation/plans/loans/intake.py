"""Ingest new loans, which arrive without ids and with dates as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from circulation.operators.numbering import assign_ids, next_id
from circulation.operators.rows import union_all
from circulation.plans.inserts import append_batches, prepare_new_rows, split_valid
from circulation.schema import LOANS
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_stored_tables, load_table, load_tables


def _load_intake(spark: SparkSession, root: str) -> DataFrame:
    """Load the loan intake, deduplicating redelivered rows."""
    return load_table(spark, root, "loan_intake").distinct()


def run_assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Assign ids to incoming loans in `seq` order, continuing from the highest stored id."""
    intake, loans = load_tables(spark, root, "loan_intake", "loans")
    incoming = intake.select("seq").distinct()
    return assign_ids(incoming, ["seq"], "loan_id", next_id(loans, "loan_id"))


def run_split_valid(
    spark: SparkSession, root: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Split incoming loans into accepted and rejected rows, listing all rejection reasons.

    Publishes `accepted` and `quarantine` as `out/screened_intake`. With `strict`, one invalid row
    fails the job before anything is published.
    """
    tables = load_stored_tables(spark, root, "members", "catalogue")

    def write(folder: Folder) -> None:
        accepted, rejects = split_valid(
            tables, LOANS, _load_intake(spark, root), strict
        )
        folder.write_all(accepted=accepted, quarantine=rejects)

    output = publish(
        spark, out, "screened_intake", write, root, ["loan_intake"], strict=strict
    )
    results = union_all(
        [output.read("accepted").select("seq"), output.read("quarantine")]
    )
    return results.select("seq", isnull("reasons").alias("accepted"), "reasons")


def run_append_rows(
    spark: SparkSession, root: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Append all valid incoming loans in a single insert and return the updated table.

    Unlike in `run_append_loan_batches`, an invalid row does not block other rows, unless `strict`
    makes it fail the whole job. Publishes `loans` and `quarantine` as `out/inserted_loans`.
    """
    tables = load_stored_tables(spark, root, "loans", "members", "catalogue")

    def write(folder: Folder) -> None:
        new_loans, rejects = prepare_new_rows(
            tables, LOANS, _load_intake(spark, root), strict
        )
        folder.write_all(added_loans=new_loans, quarantine=rejects)

    output = publish(
        spark, out, "inserted_loans", write, root, ["loan_intake"], strict=strict
    )
    return output.read("loans")


def run_append_loan_batches(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Insert each batch of new loans atomically and report whether each row was appended.

    Publishes the updated `loans`, the `appended` rows and the `quarantine` of failed batches as
    `out/loan_batches`. The stored loans are reused, not rewritten.
    """
    tables = load_stored_tables(spark, root, "loans", "members", "catalogue")

    def write(folder: Folder) -> None:
        appended, failed = append_batches(tables, LOANS, _load_intake(spark, root))
        new_loans = appended.select(LOANS.columns)
        folder.write_all(added_loans=new_loans, appended=appended, quarantine=failed)

    output = publish(spark, out, "loan_batches", write, root, ["loan_intake"])
    failed = output.read("quarantine").select("seq", "batch_id", "member_id", "item_id")
    return union_all([output.read("appended"), failed]).select(
        "seq", "batch_id", isnotnull("loan_id").alias("appended"), *LOANS.columns
    )
