"""Read WARC archives and reassemble segmented records, including across files."""

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    min_by,
    nvl,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from circulation.llm.batches import SLICE_SIZE, iter_slices
from circulation.llm.warc.framing import (
    FramingError,
    labelled_digest,
    parse_http,
    parse_records,
)
from circulation.operators.joins import skew_join

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_STORED_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": _FIELDS_TYPE,
        "problem": pa.string(),
        "block": pa.binary(),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "http_status": pa.int32(),
        "http_headers": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    [_STORED_SCHEMA.field("file"), _STORED_SCHEMA.field("fields"), *_DECODED_SCHEMA]
)
# Approximate size of a record's header fields, used to estimate batch size.
_FIELD_BYTES = 512


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into one row per reassembled record.

    The columns are `record_id`, `record_type`, `target_uri`, `refers_to`, `file`, `fields` (keyed
    by lower-case name), `http_status`, `http_headers`, `payload` (transfer encoding removed),
    `payload_digest` (base32 SHA-1) and `problem`. Revisit records have no payload.

    Corrupt records are flagged in `problem` as `missing_segment`, `wrong_length`, `bad_chunking`
    or `wrong_digest`. A file that cannot be fully parsed yields its valid records followed by a
    `damaged_file` row. Segments are deduplicated. Each task loads one whole file at a time, so
    files are limited to 2 GB. Only segmented records are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed = files.mapInArrow(_parse_archives, from_arrow_schema(_STORED_SCHEMA))
    is_segment = _field("warc-segment-number").isNotNull()
    records = parsed.where(~is_segment).unionByName(
        _reassemble_segments(parsed.where(is_segment))
    )
    return records.mapInArrow(_decode_blocks, from_arrow_schema(_RECORD_SCHEMA)).select(
        _field("warc-record-id").alias("record_id"),
        _field("warc-type").alias("record_type"),
        _field("warc-target-uri").alias("target_uri"),
        _field("warc-refers-to").alias("refers_to"),
        "*",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record that each revisit refers to.

    The struct is null for non-revisit records and for revisits with no match in `records`.
    """
    originals = records.where("refers_to IS NULL").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    base_records = records.drop("original")
    revisits = skew_join(
        base_records.where("refers_to IS NOT NULL"),
        originals.dropDuplicates(["refers_to"]),
        "refers_to",
        "left",
    )
    return base_records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _field(name: str) -> Column:
    return col("fields")[name]


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validating the numbering and total length."""
    number = _field("warc-segment-number").try_cast("int")
    origin_id = coalesce(_field("warc-segment-origin-id"), _field("warc-record-id"))
    # Casting to string preserves the bytes and allows linear-time comparison and concatenation.
    segment = struct(number.alias("number"), col("block").cast("string").alias("block"))
    grouped = segments.groupBy(origin_id).agg(
        min_by(struct("file", "fields"), nvl(number, lit(0))).alias("first"),
        array_sort(collect_set(segment)).alias("parts"),
        F.max(_field("warc-segment-total-length").try_cast("bigint")).alias("total"),
    )
    reassembled = grouped.withColumn(
        "block", array_join("parts.block", "").cast("binary")
    )
    is_complete = col("parts.number") == sequence(lit(1), size("parts"))
    problem = when(~is_complete | isnull("total"), "missing_segment")
    problem = problem.when(length("block") != col("total"), "wrong_length")
    return reassembled.select("first.*", problem.alias("problem"), "block")


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for fields, block in parse_records(content.as_py()):
                    rows.append({"file": file, "fields": fields, "block": block})
                    batch_bytes += len(block) + _FIELD_BYTES
                    if batch_bytes >= SLICE_SIZE:
                        yield pa.RecordBatch.from_pylist(rows, _STORED_SCHEMA)
                        rows, batch_bytes = [], 0
            except FramingError:
                rows.append({"file": file, "fields": {}, "problem": "damaged_file"})
    yield pa.RecordBatch.from_pylist(rows, _STORED_SCHEMA)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    header_names = ("warc-type", "content-type", "warc-payload-digest")
    for batch in batches:
        for row_slice in iter_slices(batch["block"]):
            file, fields, problems, blocks = batch[row_slice].columns
            headers = [
                pc.map_lookup(fields, name, "first").fill_null("")
                for name in header_names
            ]
            records = zip(
                *[column.to_pylist() for column in (problems, blocks, *headers)]
            )
            rows = [
                {"problem": problem} if problem else _decode_block(*args)
                for problem, *args in records
            ]
            decoded = pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)
            yield pa.record_batch(
                [file, fields, *decoded.columns], _RECORD_SCHEMA.names
            )


def _decode_block(
    block: bytes, record_type: str, content_type: str, expected_digest: str
) -> dict:
    has_payload = record_type != "revisit"
    status, headers, payload = None, None, block
    if content_type.lower().startswith("application/http"):
        try:
            status, headers, payload = parse_http(block, has_payload)
        except FramingError:
            return {"problem": "bad_chunking"}
    decoded = {"http_status": status, "http_headers": headers}
    if has_payload:
        digest = labelled_digest(payload)
        decoded |= {"payload": payload, "payload_digest": digest.removeprefix("sha1:")}
        if expected_digest != digest and _is_digest_mismatch(expected_digest, payload):
            decoded["problem"] = "wrong_digest"
    return decoded


def _is_digest_mismatch(expected_digest: str, payload: bytes) -> bool:
    """Return True if a base32 or hex digest differs from the payload's. Skip unknown algorithms."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, payload).digest()
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return value.rstrip("=") not in encoded_digests
