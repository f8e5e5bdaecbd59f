"""Write pages to WARC archives, deduplicating identical payloads."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, md5, sha2, struct, to_json

from circulation.llm.batches import slice_batches
from circulation.llm.frames import freeing_shuffles, coalesce_to_empty
from circulation.llm.warc.framing import chunked, format_record, labelled_digest
from circulation.operators.joins import skew_join
from circulation.sources.folders import Folder
from circulation.sources.scratch import drop_materialised, materialise

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 50_000
PAGE_ID_FIELD = "Page-ID"

# WARC 1.1 profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per `(page_id, url, html)` row to `.warc.gz` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is
    written as a response and the rest as revisits. Responses longer than `segment_bytes` are split
    into continuation records, which may span files. Null HTML is treated as empty, a null ID is
    omitted and sorts lowest, and a missing URL falls back to the record's URN. Rows identical in
    all three columns are each written with the same record ID. Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed = pages.select(
        "page_id", "url", coalesce_to_empty("html").cast("binary").alias("text")
    )
    hashed = hashed.withColumn("digest", sha2("text", 256))
    keyed = hashed.withColumn(
        "record", md5(to_json(struct("page_id", "url", "digest")))
    )

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = [
                _compress_record_as_line(record)
                for page in batch.to_pylist()
                for record in _iter_page_records(
                    page, warc_date, segment_bytes, chunk_bytes
                )
            ]
            yield pa.record_batch({"line": lines})

    with freeing_shuffles(pages.sparkSession):
        revisits = _find_revisits(keyed.filter(length("text") >= min_revisit_bytes))
        joined = keyed.drop("digest").join(revisits, "record", "left")
        lines = joined.mapInArrow(serialise, "line binary").select(
            col("line").cast("string")
        )
        lines.write.option("maxRecordsPerFile", records_per_file).text(
            path, lineSep="\0"
        )
        drop_materialised(revisits)
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.startswith("part-") and name.endswith(".txt"):
            (folder / name).rename(folder / f"{name.removesuffix('.txt')}.warc.gz")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each `record` with a duplicate payload to its `original`, without shuffling payloads."""
    digests = materialise(pages.select("digest", "page_id", "record"))
    original = F.max(struct("page_id", "record"))["record"].alias("original")
    originals = (
        digests.groupBy("digest")
        .agg(original, count("*").alias("pages"))
        .filter("pages > 1")
    )
    duplicates = skew_join(digests, originals, "digest").filter("record != original")
    revisits = materialise(duplicates.select("record", "original").distinct())
    drop_materialised(digests)
    return revisits


def _iter_page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    record_id = uuid.UUID(page["record"], version=3)
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or record_id.urn, punctuation),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": labelled_digest(page["text"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"]:
        original_id = uuid.UUID(page["original"], version=3)
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        yield format_record(
            fields | {"WARC-Refers-To": f"<{original_id.urn}>"}, _HTTP_RESPONSE_HEADER
        )
        return

    block = _HTTP_RESPONSE_HEADER + chunked(page["text"], chunk_bytes)
    first, *remaining = (
        block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)
    )
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if remaining else None}, first
    )
    for number, segment in enumerate(remaining, start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(record_id, str(number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number > len(remaining) else None
            ),
        }
        yield format_record(continuation_fields, segment)


def _compress_record_as_line(record: bytes) -> bytes:
    """Compress a record into its own gzip member and strip the trailing zero byte.

    Spark's text writer commits files safely on any file system, but appends a separator to each
    row. A gzip member ends with the most significant byte of its uncompressed size, which is zero
    below 16 MiB, so a NUL separator restores it. If that byte is nonzero, an empty member is
    appended before stripping.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
