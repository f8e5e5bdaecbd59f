"""Predict an item's type from its title."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from circulation.functions.text import folded, is_one_of
from circulation.policy import BOOK, ITEM_TYPES
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_table

DEFAULT_CUTOFF = date(2020, 1, 1)

_log = logging.getLogger(__name__)


def fit_item_type_model(examples: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model that predicts `known_type` from hashed `item_title` tokens."""
    types = sorted(examples.agg(collect_set("known_type")).first()[0])
    if not types:
        _log.warning(
            "there are no items of a known type to learn from; all are taken for books"
        )
        fallback_sql = f"SELECT *, '{BOOK.lower()}' AS predicted_type FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    label = array_position(lit(types), col("known_type")) - 1
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**16, binary=True
    )
    training_data = hashing_tf.transform(_with_words(examples)).withColumn(
        "label", label
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=types
    )
    return PipelineModel(
        [hashing_tf, NaiveBayes(smoothing=0.05).fit(training_data), label_decoder]
    )


def classify_item_type(model: PipelineModel, items: DataFrame) -> DataFrame:
    """Add a `predicted_type` column based only on `item_title`."""
    return model.transform(_with_words(items)).select(*items.columns, "predicted_type")


def _with_words(items: DataFrame) -> DataFrame:
    """Tokenise the title into words and punctuation marks.

    Numbers are normalised to 0 because their presence is more predictive than their value.
    """
    title = regexp_replace(lower("item_title"), "[0-9]+", "0")
    return items.withColumn(
        "words", regexp_extract_all(title, lit(r"[\p{L}\p{M}]+|\S"), 0)
    )


def run_classify_item_type(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the type of items that were added on or after `cutoff` or have no known type.

    Publishes the model to `out/item_type_model`, then reloads it for scoring.
    """
    known_type = when(is_one_of("item_type", *ITEM_TYPES), folded("item_type"))
    items = load_table(spark, root, "catalogue").withColumn("known_type", known_type)
    is_training_row = isnotnull("known_type") & (col("date_added") < cutoff)

    def fit_and_save(folder: Folder) -> None:
        fit_item_type_model(items.filter(is_training_row)).save((folder / "model").path)

    model_dir = publish(
        spark, out, "item_type_model", fit_and_save, root=root, cutoff=cutoff
    )
    model = PipelineModel.load((model_dir / "model").path)
    scored = classify_item_type(model, items.filter(~is_training_row))
    return scored.select("item_id", "known_type", "predicted_type")
