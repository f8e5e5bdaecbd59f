"""Accounting reports on fines and repayments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    isnotnull,
    min_by,
    to_date,
    when,
    zeroifnull,
)

from circulation.functions.lending import money_total
from circulation.functions.text import folded
from circulation.operators.joins import flag_matches, skew_join
from circulation.operators.rows import explode_cases, union_all
from circulation.operators.running import position, with_running_aggregates, total
from circulation.sources.tables import load_table, load_tables


def reconcile_fines(fines: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return one row per fine and failed check (`problem`), with the discrepancy `amount`.

    'paid_mismatch' compares the paid amount with the repayments, 'balance_mismatch' compares the
    total with paid plus outstanding, and 'overpaid' flags repayments exceeding the total.
    'double_charge' sums the excess from duplicate positive repayments (same timestamp and amount).
    """
    amount = col("amount_repaid")
    payment_count = col("count")
    repayment_totals = (
        repayments.groupBy("fine_id", "repayment_date", "amount_repaid")
        .agg(count("*").alias("count"), F.sum(amount).alias("subtotal"))
        .groupBy("fine_id")
        .agg(
            F.sum("subtotal").alias("repaid"),
            F.sum(
                when((amount > 0) & (payment_count > 1), col("subtotal") - amount)
            ).alias("surplus"),
        )
    )
    fine_total = col("total_overdue_fine")
    paid = col("fines_paid")
    paid_diff = paid - money_total("repaid")
    balance_diff = fine_total - paid - col("fines_outstanding")
    overpayment = money_total("repaid") - fine_total
    checks = {
        "paid_mismatch": (paid_diff != 0, paid_diff),
        "balance_mismatch": (balance_diff != 0, balance_diff),
        "overpaid": (overpayment > 0, overpayment),
        "double_charge": (isnotnull("surplus"), col("surplus")),
    }
    cases = [
        (condition, {"problem": name, "amount": money_total(value)})
        for name, (condition, value) in checks.items()
    ]
    discrepancies = explode_cases(
        fines.join(repayment_totals, "fine_id", "left"), ["fine_id", "member_id"], cases
    )
    return discrepancies.select("fine_id", "problem", "member_id", "amount")


def repayment_ledger(repayments: DataFrame, fines: DataFrame) -> DataFrame:
    """Return each stored fine's running balance; `settles` flags the first payment to clear it."""
    ledger = with_running_aggregates(
        skew_join(repayments, fines.select("fine_id", "total_overdue_fine"), "fine_id"),
        ["fine_id"],
        ["repayment_date", "repayment_id"],
        payment_no=position(),
        paid_so_far=total("amount_repaid"),
    ).select(
        "repayment_id",
        "fine_id",
        "repayment_date",
        "amount_repaid",
        "payment_no",
        money_total("paid_so_far").alias("paid_so_far"),
        money_total(col("total_overdue_fine") - col("paid_so_far")).alias("balance"),
    )
    settling_payments = (
        ledger.filter("balance <= 0")
        .groupBy("fine_id")
        .agg(min_by("repayment_id", "payment_no").alias("repayment_id"))
    )
    return flag_matches(ledger, settling_payments, "repayment_id", "settles")


def repayment_takings(repayments: DataFrame) -> DataFrame:
    """Sum payments and refunds by month and method; 'ALL' marks monthly and grand totals."""
    amount = col("amount_repaid")
    monthly_method_totals = repayments.groupBy(
        date_format(to_date("repayment_date"), "yyyy-MM").alias("pay_month"),
        folded("repayment_method").alias("pay_method"),
    ).agg(
        count("*").alias("payments"),
        F.sum(when(amount > 0, amount)).alias("taken"),
        F.sum(when(amount < 0, -amount)).alias("refunded"),
    )
    # Unlike rollup(), this produces the grand total row even if there are no repayments.
    rollup_levels = [
        monthly_method_totals.groupBy(*group_keys).agg(
            zeroifnull(F.sum("payments")).alias("payments"),
            money_total(F.sum("taken")).alias("taken"),
            money_total(F.sum("refunded")).alias("refunded"),
        )
        for group_keys in (["pay_month", "pay_method"], ["pay_month"], [])
    ]
    net = money_total(col("taken") - col("refunded"))
    return union_all(rollup_levels).fillna("ALL").withColumn("net", net)


def run_reconcile_fines(spark: SparkSession, root: str) -> DataFrame:
    """Find fines with inconsistent amounts or suspected duplicate payments."""
    return reconcile_fines(*load_tables(spark, root, "overdue_fines", "repayments"))


def run_repayment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Report each fine's balance after every payment, and which payment settled it."""
    return repayment_ledger(*load_tables(spark, root, "repayments", "overdue_fines"))


def run_repayment_takings(spark: SparkSession, root: str) -> DataFrame:
    """Report amounts collected and refunded by month and payment method."""
    return repayment_takings(load_table(spark, root, "repayments"))
