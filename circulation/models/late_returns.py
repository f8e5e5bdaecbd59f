"""Predict at checkout whether a loan will miss its due date."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    year,
    zeroifnull,
)

from circulation.functions.lending import days_between, is_open, returned_late, today
from circulation.functions.text import is_one_of
from circulation.models.classifier import Classifier, build_feature_struct
from circulation.operators.joins import skew_join
from circulation.policy import CLOSING_TIME, ITEM_TYPES, TRAINING_CUTOFF
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables

# Pseudo-counts of late and on-time loans, used to smooth each member's history.
_PRIOR_LATE, _PRIOR_PUNCTUAL = 1, 4


@dataclass(frozen=True)
class LateReturnModel:
    """A fitted classifier and the per-member `loans` and `late_loans` counts used for scoring."""

    classifier: Classifier
    records: DataFrame

    @classmethod
    def fit(
        cls, loans: DataFrame, members: DataFrame, catalogue: DataFrame, cutoff: date
    ) -> Self:
        """Train on loans issued and due before `cutoff`, whose outcomes were known by then."""
        labelled = loans.filter(
            (col("loan_date") < cutoff) & (col("loan_due_date") < cutoff)
        )
        labelled = labelled.withColumn("was_late", was_late())
        agg_exprs = [
            count("*").alias("loans"),
            count_if("was_late").alias("late_loans"),
        ]
        member_stats = materialise(labelled.groupBy("member_id").agg(*agg_exprs))
        # Exclude each loan from its member's counts (leave-one-out) to prevent target leakage.
        examples = _with_context(
            labelled, members, catalogue, member_stats
        ).withColumns(
            {
                "loans": col("loans") - 1,
                "late_loans": col("late_loans") - col("was_late").cast("int"),
            }
        )
        return cls(
            Classifier.fit(examples.select("was_late", _build_features()), "was_late"),
            member_stats,
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(Classifier.load(folder), folder.read("records"))

    def save(self, folder: Folder) -> None:
        self.classifier.save(folder)
        folder.write("records", self.records)

    def score(
        self, loans: DataFrame, members: DataFrame, catalogue: DataFrame
    ) -> DataFrame:
        """Add `late_probability` to loans, including those with new or unknown members or items."""
        featurised = _with_context(loans, members, catalogue, self.records).select(
            "*", _build_features()
        )
        probability = self.classifier.probability()
        return featurised.select(*loans.columns, probability.alias("late_probability"))


def was_late() -> Column:
    """Return whether a loan is still open or was returned late. Assumes its due date has passed."""
    return is_open() | returned_late()


def _with_context(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame, member_stats: DataFrame
) -> DataFrame:
    member_profiles = member_stats.join(
        members.select("member_id", "dob"), "member_id", "full"
    )
    loans_with_type = skew_join(
        loans, catalogue.select("item_id", "item_type"), "item_id", "left"
    )
    return skew_join(loans_with_type, member_profiles, "member_id", "left")


def _build_features() -> Column:
    late_count = zeroifnull("late_loans")
    on_time_count = zeroifnull("loans") - late_count
    age = year("loan_date") - year("dob")
    days_allowed = days_between("loan_date", "loan_due_date")
    return build_feature_struct(
        {
            "log_odds_of_member": log(
                (late_count + _PRIOR_LATE) / (on_time_count + _PRIOR_PUNCTUAL)
            ),
            "log_days_allowed": log1p(greatest(days_allowed, lit(0))),
            "due_before_loan": days_allowed < 0,
            "under_25": age < 25,
            "over_64": age > 64,
        }
        | {
            f"is_{t.lower().replace(' ', '_')}": is_one_of("item_type", t)
            for t in ITEM_TYPES
        }
    )


def run_predict_late_returns(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    as_of: datetime = CLOSING_TIME,
) -> DataFrame:
    """Predict late returns for loans issued on or after `cutoff`, alongside the actual outcomes.

    Publishes the model to `out/late_return_model`, then reloads it for scoring.
    """
    loans, members, catalogue = load_tables(
        spark, root, "loans", "members", "catalogue"
    )

    def fit_and_save(folder: Folder) -> None:
        LateReturnModel.fit(loans, members, catalogue, cutoff).save(folder)

    model_dir = publish(
        spark, out, "late_return_model", fit_and_save, root=root, cutoff=cutoff
    )
    holdout = loans.filter(
        (col("loan_date") >= cutoff) & (col("loan_due_date") < today(as_of))
    )
    scored = LateReturnModel.load(model_dir).score(holdout, members, catalogue)
    return scored.select("loan_id", was_late().alias("was_late"), "late_probability")
