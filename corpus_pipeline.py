"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. The first four only filter rows and preserve the
schema. Null and empty texts are dropped in the first stage, and duplicate rows in the third.
"""

from pyspark.sql import DataFrame, SparkSession

from circulation.llm import exact_dedup, jaccard, language_id, packing, quality_rules
from circulation.llm.batches import limit_arrow_batches
from circulation.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from circulation.llm.tokenizing import resolve_tokenizer_path, with_token_ids
from circulation.sources.folders import Folder
from circulation.sources.scratch import drop_materialised, materialise


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality_rules.drop_rejected(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages labelled in the corpus.

    The filter ignores a document's own label, null or not. If no profile can be fitted, keep all rows.
    """
    limit_arrow_batches(spark)
    profiles = language_id.fit_language_profiles(docs)
    return language_id.keep_languages(docs, profiles) if profiles.languages else docs


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    limit_arrow_batches(spark)
    return jaccard.drop_near_duplicates(docs, jaccard.Similarity(words=5, percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    limit_arrow_batches(spark)
    encoded = with_token_ids(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("language_id", filter_by_language),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read back."""
    docs = Folder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        result = materialise(stage(spark, docs, sf_dir))
        drop_materialised(docs)
        docs = result
    return docs
