"""Incremental streaming aggregates: daily loan counts and each member's fine balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, zeroifnull

from circulation.functions.lending import money_total
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.plans.inserts import split_valid
from circulation.schema import LOANS
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_stored_tables, load_table, stream_table
from circulation.streaming.feed import StreamCycle
from circulation.streaming.parts import partition_by_id


def add_loan_counts(counts: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Increment `new_loans` and `no_of_loans` for each new loan, grouped by `loan_date`."""
    increments = new_loans.select(
        "loan_date", lit(1).alias("new_loans"), lit(1).alias("no_of_loans")
    )
    sums = [F.sum(column).alias(column) for column in ("new_loans", "no_of_loans")]
    return counts.unionByName(increments).groupBy("loan_date").agg(*sums)


def add_payments(balances: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply new payments and return the updated balance for each `member_id`."""
    entries = payments.select(
        "member_id",
        lit(1).alias("payments"),
        col("amount_repaid").alias("repaid"),
        col("repayment_date").alias("last_repayment"),
    )
    total_fined = money_total(F.sum("fined"))
    total_repaid = money_total(F.sum("repaid"))
    return (
        union_all([balances, entries])
        .groupBy("member_id")
        .agg(
            total_fined.alias("fined"),
            zeroifnull(F.sum("payments")).alias("payments"),
            total_repaid.alias("repaid"),
            money_total(total_fined - total_repaid).alias("balance"),
            F.max("last_repayment").alias("last_repayment"),
        )
    )


def run_stream_daily_loan_counts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update and return the number of loans per date.

    Redelivered rows are deduplicated, however late. Persists `counts`, the cumulative `intake` and a
    `quarantine` of its invalid rows under `out/daily_loan_counts`. If the stored loans change, they
    are recounted. If members or catalogue items change, the entire intake is revalidated.
    """
    cycle = StreamCycle(spark, out, "daily_loan_counts")
    needs_recount = cycle.stored_changed(root, "loans")
    needs_revalidation = cycle.stored_changed(root, "members", "catalogue")
    tables = load_stored_tables(spark, root, "loans", "members", "catalogue")
    batch = cycle.receive(stream_table(spark, root, "loan_intake", files_per_batch))
    intake = cycle.unseen("seen", batch, "seq")
    cycle.append("intake", intake)

    counts = tables["loans"].selectExpr(
        "loan_date", "0L AS new_loans", "1L AS no_of_loans"
    )
    if needs_revalidation:
        intake = cycle.read("intake")
    elif needs_recount:
        previous_counts = cycle.read("counts").filter("new_loans > 0")
        counts = counts.union(
            previous_counts.select("loan_date", "new_loans", "new_loans")
        )
    else:
        counts = cycle.read("counts")
    valid_loans, rejected_loans = split_valid(tables, LOANS, intake)
    cycle.replace("counts", add_loan_counts(counts, valid_loans))
    (cycle.replace if needs_revalidation else cycle.append)(
        "quarantine", rejected_loans
    )
    cycle.commit()
    return cycle.read("counts")


def run_stream_fine_balances(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally apply repayments and return the balance of each fined member.

    Persists `balances`, the cumulative `repayments` and a `quarantine` of repayments with no matching
    fine under `out/fine_balances`. If the stored fines change, balances and quarantine are rebuilt.
    """
    cycle = StreamCycle(spark, out, "fine_balances")
    full_refresh = cycle.stored_changed(root, "overdue_fines")
    fines = load_table(spark, root, "overdue_fines")
    batch = cycle.receive(stream_table(spark, root, "repayments", files_per_batch))
    cycle.append("repayments", batch)
    pending_repayments = cycle.read("repayments") if full_refresh else batch
    joined = skew_join(
        pending_repayments, fines.select("fine_id", "member_id"), "fine_id", "left"
    )
    joined = materialise(joined)
    payments = joined.filter(isnotnull("member_id"))
    cycle.update(
        "balances",
        lambda balances: add_payments(balances, payments),
        partition_by_id("member_id"),
        touching=payments,
        initial=fines.select("member_id", col("total_overdue_fine").alias("fined")),
        afresh=full_refresh,
    )
    unmatched = joined.filter(isnull("member_id")).select(batch.columns)
    (cycle.replace if full_refresh else cycle.append)("quarantine", unmatched)
    cycle.commit()
    return cycle.read("balances")
