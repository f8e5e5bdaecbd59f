"""Queries that run each corpus operator on its full source table with production settings."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    xxhash64,
)
from tokenizers import Tokenizer

from circulation.llm import bpe, jaccard, packing, quality_rules, warc
from circulation.llm.batches import sliced_udf
from circulation.llm.exact_dedup import find_duplicate_groups
from circulation.llm.frames import coalesce_to_empty
from circulation.llm.language_id import identify_language, fit_language_profiles
from circulation.llm.quality_classifier import fit_classifier, score_quality
from circulation.llm.sharding import assign_shards
from circulation.llm.token_counts import count_tokens, read_vocabulary
from circulation.llm.tokenizing import (
    ids_as_bytes,
    resolve_tokenizer_path,
    with_token_ids,
)
from circulation.sources.folders import Folder
from circulation.sources.outputs import resolve_output_folder
from circulation.sources.scratch import materialise

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"

_NUM_FOLDS = 5


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    groups = find_duplicate_groups(_read_documents(spark, root))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def run_bpe_round_trip(
    spark: SparkSession, root: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and a digest of each result."""
    path = tokenizer or resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer_bc = spark.sparkContext.broadcast(Tokenizer.from_file(path))

    def make_reporter() -> Callable[[pa.Array], pa.Array]:
        decode = bpe.make_batch_decoder(tokenizer_bc.value)

        def build_report(ids: pa.Array) -> pa.Array:
            counts = ids.value_lengths().cast(pa.int64())
            fields = [counts, _sha256(ids_as_bytes(ids)), _sha256(decode(ids))]
            return pa.StructArray.from_arrays(
                fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

        return build_report

    # A single UDF over the ids runs in the same Python worker as the encoder, avoiding a second.
    report_udf = sliced_udf(
        make_reporter, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    encoded = bpe.encode(_read_documents(spark, root), path)
    return encoded.select("doc_id", report_udf("ids").alias("report")).select(
        "doc_id", "report.*"
    )


def run_similar_documents(
    spark: SparkSession, root: str, words: int = 3, percent: int = 90
) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    return jaccard.similar_groups(
        _read_documents(spark, root), jaccard.Similarity(words, percent)
    )


def run_quality_scores(
    spark: SparkSession, root: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality. The labels of one of five folds are held out."""
    docs = _read_documents(spark, root)
    classifier = fit_classifier(
        docs, Folder(spark, root).read("labels").filter(~_is_held_out())
    )
    return score_quality(docs, classifier).select(
        "doc_id",
        _is_held_out(),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def run_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Report each document's basic measures and flags for failing a base rule or passing all."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_rules(_read_documents(spark, root), report=report)
    base_failed = greatest(
        *[rule.rejects(results) for rule in quality_rules.BASE_RULES]
    )
    return results.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language. One of five folds is held out from training."""
    docs = _read_documents(spark, root)
    predictions = identify_language(
        docs, fit_language_profiles(docs.filter(~_is_held_out()))
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def run_token_counts(
    spark: SparkSession, root: str, model: str | None = None
) -> DataFrame:
    """Count each document's tokens, using a SentencePiece model's scores as a unigram model."""
    vocabulary = read_vocabulary(model or resolve_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(_read_documents(spark, root), vocabulary).select(
        "doc_id", "n_tokens"
    )


def run_archive_pages(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives under `out`, then read them back and report each page."""
    archive_path = (resolve_output_folder(spark, out) / "archives").path
    warc.write_archives(Folder(spark, root).read("pages"), archive_path)
    records = warc.read_archives(spark, archive_path).select(
        col("fields")[warc.PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        *("payload_digest", "record_id", "record_type", "refers_to", "problem"),
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return warc.resolve_revisits(
        materialise(records.distinct()), "page_id", *payload_cols
    ).select(
        "page_id",
        *[
            coalesce(column, f"original.{column}").alias(column)
            for column in payload_cols
        ],
        "record_type",
        col("original.page_id").alias("refers_to"),
        "problem",
    )


def run_packed_pieces(
    spark: SparkSession, root: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    path = tokenizer or resolve_tokenizer_path(PACKING_TOKENIZER)
    encoded = with_token_ids(_read_documents(spark, root), path)
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksums, SEQUENCE_TOKENS)


def run_document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Assign all documents to shards balanced by row count, co-locating identical texts."""
    text_bytes = coalesce_to_empty("text").cast("binary")
    metadata = _read_documents(spark, root).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    assigned = assign_shards(metadata, shards, key="text_hash", order="doc_id")
    return assigned.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def _read_documents(spark: SparkSession, root: str) -> DataFrame:
    return Folder(spark, root).read("documents")


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    return fold.eqNullSafe(0).alias("held_out")


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(value.as_buffer()).hexdigest() for value in values])
