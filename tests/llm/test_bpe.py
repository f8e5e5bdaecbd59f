import hashlib
import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from circulation.llm import bpe
from circulation.llm.queries import run_bpe_round_trip
from circulation.llm.tokenizing import (
    WordEncoder,
    WordCache,
    load_tokenizer,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_as_map, read_rows

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EMPTY_SHARED_CHUNKS = pa.schema(
    {"chunk": pa.binary(), "ids": pa.list_(pa.int32())}
).empty_table()
FRAGMENTS = [*"aZ9.,'éÉß× \n\t ́ 漢🎵", "  ", "'ll", "the ", "ing", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@pytest.fixture(scope="module", params=FILES)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    tokenizer, merges = load_tokenizer(path)
    assert merges
    return WordEncoder(tokenizer, merges)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_digests_match_reference_tokenizer(spark, tiny):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILES[0]))
    expected = []
    for row in read_rows(tiny, "documents"):
        ids = encode_token_ids(tokenizer, row["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(run_bpe_round_trip(spark, tiny).collect()) == sorted(expected)


def test_round_trip_matches_reference_for_edge_cases_and_shared_passages(
    spark, path, tokenizer
):
    overlapping_texts = [
        f"{generate_text(seed, seed)} {generate_text(0, 300)}{seed}"
        for seed in range(6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        generate_text(1, 40_000),
    ]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    rows = bpe.decode(
        bpe.encode(docs, path, chunk_bytes=64, shared_bytes=1500), path
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == encode_token_ids(tokenizer, row.text)
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(TEXTS, min_size=1, max_size=4),
    st.sampled_from([2, 8, 64]),
    st.integers(0, 1),
)
def test_encoding_is_independent_of_chunk_boundaries(
    tokenizer, encoder, texts, chunk_bytes, repair_radius
):
    texts = [text * 3 for text in texts]
    actual = bpe.encode_by_chunks(
        pa.array(texts), encoder, EMPTY_SHARED_CHUNKS, chunk_bytes, repair_radius
    )
    assert actual.to_pylist() == [encode_token_ids(tokenizer, text) for text in texts]


def test_latin_character_merges_match_reference_tokenizer(tokenizer, encoder):
    rng = Random(1)
    characters = [*map(chr, range(0x20, 0x180)), *"aeilnorst" * 40]
    words = [
        "".join(rng.choices(characters, k=rng.randint(1, 9))) for _ in range(20_000)
    ]
    words += [letter * length for letter in "aSé" for length in range(1, 40)]
    texts = [" ".join(words), "\n".join(words), ".,".join(words)]
    assert encoder(pa.array(texts)).to_pylist() == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_shared_chunks_are_reused_at_any_offset(spark, path, tokenizer, encoder):
    passage = generate_text(0, 3000)
    encoder_inputs = []
    texts = documents(
        spark, [generate_text(seed, 5 + seed) + passage for seed in (1, 2)]
    ).select("text")
    shared_chunks = bpe.encode_shared_chunks(
        texts, broadcast_tokenizer(spark, path), 512, 1 << 20
    )

    def spy_encoder(batch):
        encoder_inputs.extend(batch.to_pylist())
        return encoder(batch)

    text = "A new beginning: " + passage
    actual = bpe.encode_by_chunks(pa.array([text]), spy_encoder, shared_chunks, 512)
    assert actual.to_pylist() == [encode_token_ids(tokenizer, text)]
    assert sum(map(len, encoder_inputs)) < len(text) / 4


def test_decode_ignores_unknown_ids_and_nulls(spark, path, tokenizer):
    rows = [(1, None), (2, []), (3, [None, 320, -4, 10**6])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "id int, ids array<int>").coalesce(1), path
    )
    assert collect_as_map(decoded, "id", "decoded") == {
        1: "",
        2: "",
        3: tokenizer.decode([320]),
    }


def test_word_cache_is_correct_after_eviction():
    cache = WordCache(lambda words: words.cast(pa.large_string()), max_bytes=200)
    for seed in range(5):
        words = generate_text(seed).split()
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == words


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(ValueError, match="independently"):
        broadcast_tokenizer(spark, str(tmp_path / "t.json"))


def test_empty_table_returns_no_encodings(spark, tmp_path):
    assert run_bpe_round_trip(spark, write_corpus(tmp_path, [])).collect() == []
