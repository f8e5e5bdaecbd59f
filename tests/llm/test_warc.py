"""WARC read and write tests. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from circulation.llm.queries import run_archive_pages
from circulation.llm.warc import read_archives, resolve_revisits, write_archives
from circulation.llm.warc.framing import FramingError, chunked, decode_chunked_body
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import read_rows

PAGES = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
HEAD = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding:\r\n Chunked\r\n\r\n"
MESSAGE = HEAD + b"4;note=x\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n"
PAYLOAD = b"ab\r\n0123456789"


def pages_table(rows):
    return pa.Table.from_pylist([dict(zip(PAGES.names, row)) for row in rows], PAGES)


def record(record_id, block, *headers):
    header_lines = [
        "WARC/1.0",
        f"warc-record-id: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id, block, *headers):
    return record(
        record_id,
        block,
        "WARC-Type: response",
        "Content-Type: application/http",
        *headers,
    )


def make_segmented_records(record_id, total=len(MESSAGE)):
    continuation_headers = [
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: <{record_id}>",
    ]
    last_segment_headers = [
        "WARC-Segment-Number: 3",
        f"WARC-Segment-Total-Length: {total}",
    ]
    return [
        response(record_id, MESSAGE[:10], "WARC-Segment-Number: 1"),
        record(
            f"{record_id}2",
            MESSAGE[10:70],
            *continuation_headers,
            "WARC-Segment-Number: 2",
        ),
        record(
            f"{record_id}3", MESSAGE[70:], *continuation_headers, *last_segment_headers
        ),
    ]


def test_archive_round_trip_reports_every_page(spark, tiny, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(tiny, "pages")]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        generate_text(1, 50_000),
        *[rows[0][2]] * 30,
    ]
    rows += [(1000 + i, None, text) for i, text in enumerate(texts)]
    latest_id_by_html = {html or "": page_id for page_id, _, html in sorted(rows)}
    expected = []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        original_id = latest_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref, None))
    result_df = run_archive_pages(
        spark, write_corpus(tmp_path, [], pages=pages_table(rows))
    )
    assert sorted(result_df.collect()) == expected


def test_reassembles_payloads_segmented_across_files(spark, out):
    warc_like_text = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
        + generate_text(1, 300, "east")
    )
    rows = [
        (1, "http://example.com/a b\r\nc", warc_like_text),
        (3, "http://example.com/3", "tiny"),
    ]
    rows += [
        (None, "http://example.com/é", warc_like_text),
        (4, "http://example.com/4", "tiny"),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(pages_table(rows)))
    size_options = {"segment_bytes": 101, "chunk_bytes": 37, "records_per_file": 7}
    write_archives(pages_df, out, min_revisit_bytes=5, **size_options)
    files = list(Path(out).glob("*.warc.gz"))
    assert len(files) > 3
    for file in files:
        first_member = zlib.decompressobj(wbits=31).decompress(file.read_bytes())
        assert (
            first_member.startswith(b"WARC/1.1\r\n")
            and first_member.count(b"WARC-Type") == 1
        )
    records = resolve_revisits(read_archives(spark, out), "payload").collect()
    actual = {
        r.target_uri: (r.record_type, (r.original or r).payload, r.problem)
        for r in records
    }
    assert actual == {
        "http://example.com/a%20b%0D%0Ac": ("response", warc_like_text.encode(), None),
        "http://example.com/%C3%A9": ("revisit", warc_like_text.encode(), None),
        "http://example.com/3": ("response", b"tiny", None),
        "http://example.com/4": ("response", b"tiny", None),
    }


def test_reassembles_third_party_archives_and_reports_corruption(spark, tmp_path):
    valid_segments = make_segmented_records("sound")
    uncompressed_records = [
        valid_segments[2],
        *make_segmented_records("gap")[::2],
        *make_segmented_records("no_end")[:2],
        *make_segmented_records("no_start")[1:],
        *make_segmented_records("length", total=5),
        response("cut_chunk", MESSAGE[:-25]),
        response(
            "hex",
            MESSAGE,
            f"WARC-Payload-Digest: md5:{hashlib.md5(PAYLOAD).hexdigest()}",
        ),
        response("altered", MESSAGE, "WARC-Payload-Digest: sha1:AAAA"),
        record("note", b"plain", "WARC-Type: resource"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_segments[1] + valid_segments[0] + valid_segments[1])
    )
    truncated = (
        gzip.compress(response("before", MESSAGE))
        + gzip.compress(response("lost", MESSAGE))[:40]
    )
    (tmp_path / "c.warc.gz").write_bytes(truncated)
    records = read_archives(spark, str(tmp_path)).collect()
    assert {
        row.record_id: row.problem or (row.http_status, row.payload) for row in records
    } == {
        "<sound>": (404, PAYLOAD),
        "<hex>": (404, PAYLOAD),
        "<before>": (404, PAYLOAD),
        "<note>": (None, b"plain"),
        "<gap>": "missing_segment",
        "<no_end>": "missing_segment",
        "<no_start2>": "missing_segment",
        "<length>": "wrong_length",
        "<cut_chunk>": "bad_chunking",
        "<altered>": "wrong_digest",
        None: "damaged_file",
    }


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_empty_input_and_duplicate_rows(spark, tmp_path, copies):
    pages = pages_table(
        [(1, "http://example.com", generate_text(1, 9000)), (2, None, "short")] * copies
    )
    actual = run_archive_pages(spark, write_corpus(tmp_path, [], pages=pages)).collect()
    expected = [(1, "response", None), (2, "response", None)] if copies else []
    assert (
        sorted((row.page_id, row.record_type, row.problem) for row in actual)
        == expected
    )


@given(st.binary(min_size=1), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, size):
    body = chunked(payload, size)
    assert decode_chunked_body(body) == payload
    with pytest.raises(FramingError):
        decode_chunked_body(body[:-6])
