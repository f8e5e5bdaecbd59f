"""Logistic regression shared by the binary classification models."""

import json
import logging
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, struct, zeroifnull

from circulation.sources.folders import Folder
from circulation.sources.scratch import materialise_and_count

_MODEL_FILENAME = "classifier.json"

_log = logging.getLogger(__name__)


def build_feature_struct(features: dict[str, Column]) -> Column:
    """Build the `features` struct. Nulls become 0, so 0 should be neutral for every feature."""
    values = [
        zeroifnull(value.cast("double")).alias(name) for name, value in features.items()
    ]
    return struct(*values).alias("features")


@dataclass(frozen=True)
class Classifier:
    """Logistic regression weights, keyed by feature name for readability and scoring in SQL."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, label_col: str) -> Self:
        """Fit a model that predicts the boolean column `label_col` from the `features` struct.

        Duplicate examples are aggregated into one weighted row, which gives the same fit and
        speeds up each solver iteration.
        """
        feature_names = examples.schema["features"].dataType.names
        flattened = examples.select("features.*", label_col)
        weighted, row_count = materialise_and_count(
            flattened.groupBy(flattened.columns).count()
        )
        if not row_count:
            _log.warning(
                "there are no examples to learn %s from; every chance is even",
                label_col,
            )
            return cls(0.0, {})
        training_data = weighted.select(
            array_to_vector(array(*feature_names)).alias("features"),
            col(label_col).cast("double").alias("label"),
            "count",
        )
        estimator = LogisticRegression(
            family="binomial", weightCol="count", regParam=0.001, tol=1e-4
        )
        model = estimator.fit(training_data)
        return cls(
            model.intercept,
            dict(zip(feature_names, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**json.loads(folder.read_text(_MODEL_FILENAME)))

    def save(self, folder: Folder) -> None:
        folder.write_text(_MODEL_FILENAME, json.dumps(asdict(self), indent=1))

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the `features` struct."""
        terms = (
            col(f"features.{name}") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
