"""Predict churn: which active members are about to stop borrowing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, log1p, when

from circulation.functions.lending import days_between, is_open
from circulation.models.classifier import Classifier, build_feature_struct
from circulation.policy import TRAINING_CUTOFF
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables

ACTIVE_DAYS = 365
LAPSE_DAYS = 180


def predict_member_lapse(
    loans: DataFrame, members: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the lapse probability of each member who borrowed in the year before `cutoff`.

    A member lapses if they have no new loans for `LAPSE_DAYS`. The model is trained on two earlier
    snapshots whose labels were known by `cutoff`. The `lapsed` column holds the actual outcome.
    """
    training_dates = [
        cutoff - timedelta(days=LAPSE_DAYS * periods) for periods in (1, 2)
    ]
    examples = materialise(_build_examples(loans, members, [cutoff, *training_dates]))
    model = Classifier.fit(examples.filter(col("day") < cutoff), "lapsed")
    current = examples.filter(col("day") == cutoff)
    return current.select(
        "member_id", "lapsed", model.probability().alias("lapse_probability")
    )


def _build_examples(
    loans: DataFrame, members: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Build point-in-time features and labels for the members active on each snapshot date."""
    snapshot_date = col("day")
    loan_age = days_between("loan_date", snapshot_date)
    was_open = is_open() | (col("loan_return_date") >= snapshot_date)
    lookback_days = (30, 90, 180, ACTIVE_DAYS)
    activity = (
        loans.withColumn("day", explode(lit(snapshot_dates)))
        .groupBy("member_id", "day")
        .agg(
            (count_if(loan_age.between(1 - LAPSE_DAYS, 0)) == 0).alias("lapsed"),
            F.min(when(loan_age > 0, loan_age)).alias("idle_days"),
            F.max(loan_age).alias("borrowing_days"),
            count_if(loan_age > 0).alias("all_loans"),
            count_if((loan_age > 0) & was_open).alias("open_loans"),
            *[
                count_if(loan_age.between(1, n)).alias(f"loans_in_{n}")
                for n in lookback_days
            ],
        )
        .filter(col("idle_days") <= ACTIVE_DAYS)
    )
    count_cols = ["idle_days", "borrowing_days", "all_loans", "open_loans"]
    count_cols += [f"loans_in_{n}" for n in lookback_days]
    loans_missed = col("idle_days") * col("all_loans") / col("borrowing_days")
    features = {f"log_{name}": log1p(name) for name in count_cols}
    features |= {
        "log_loans_missed": log1p(loans_missed),
        "has_left": col("date_left") < snapshot_date,
    }
    return activity.join(members, "member_id").select(
        "member_id", "day", "lapsed", build_feature_struct(features)
    )


def run_predict_member_lapse(
    spark: SparkSession, root: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which active members will stop borrowing, alongside the actual outcomes."""
    return predict_member_lapse(*load_tables(spark, root, "loans", "members"), cutoff)
