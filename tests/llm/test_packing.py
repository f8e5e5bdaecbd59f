import struct
import zlib
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from circulation.llm.packing import (
    OpenBins,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from circulation.llm.queries import PACKING_TOKENIZER, run_packed_pieces
from circulation.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import create_df_from_columns, read_rows, values


def get_sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bin_placement_matches_brute_force_best_fit(lengths, max_open_bins):
    bins, loads, load_by_bin = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_load = max((load for load in loads if load + length <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads = sorted(load for load in [*loads, best_load + length] if load < 20)[
            :max_open_bins
        ]
        bin_id, offset = bins.place(length)
        assert offset == best_load == load_by_bin[bin_id]
        load_by_bin[bin_id] += length


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError, match="21"):
        OpenBins(20, 1).place(21)


def test_packing_preserves_all_tokens_and_fills_sequences(spark, sample, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    texts = [row["text"] for row in read_rows(sample, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(" a" * count for count in (1022, 1023, 1024, 2047)),
    ]
    expected = []
    for doc_id, encoding in enumerate(
        tokenizer.encode_batch([text or "" for text in texts])
    ):
        ids = [*encoding.ids, 2]
        end_offsets = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, piece_index, start, end - start, checksum))
    rows = run_packed_pieces(spark, write_corpus(tmp_path, texts)).collect()
    assert sorted(row[:5] for row in rows) == expected
    lengths = get_sequence_lengths(rows)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_parallel_packing_is_independent_of_input_partitioning(spark):
    rng = Random(1)
    lengths = sorted(rng.randint(1, 100) for _ in range(3000))
    pieces = create_df_from_columns(
        spark, doc_id=range(3000), piece=[0] * 3000, length=lengths
    )
    baseline, repartitioned = (
        sorted(pack_pieces(df, 100, open_bins=250, waves_per_lane=3).collect())
        for df in (pieces, pieces.repartition(5))
    )
    assert baseline == repartitioned and len(baseline) == 3000
    assert sum(lengths) > 0.95 * 100 * len(get_sequence_lengths(baseline))


def test_assembles_sequences_from_edge_case_rows(spark):
    rows = [(1, [5, 6, 7, 8, 9]), (None, None), (2, [4]), (2, [4]), (3, [])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    pieces = split_into_pieces(encoded, capacity=4, end_id=0)
    packed = pack_pieces(
        with_clashing_columns(pieces.withColumnRenamed("ids", "own")), 4
    )
    assert values(packed, "lane") == ["mine"] * 6
    sequences = assemble_sequences(packed.withColumn("ids", packed["own"])).collect()
    assert [len(row.ids) for row in sequences] == [4, 4, 4]
    actual = [
        (doc_id or 0, row.ids[start:end])
        for row in sequences
        for doc_id, start, end in zip(
            row["keys"], row.offsets, [*row.offsets[1:], None]
        )
    ]
    assert sorted(actual) == [
        (0, [0]),
        (1, [5, 6]),
        (1, [7, 8, 9, 0]),
        *[(2, [4, 0])] * 2,
        (3, [0]),
    ]


def test_empty_table_returns_no_pieces(spark, tmp_path):
    assert run_packed_pieces(spark, write_corpus(tmp_path, [])).collect() == []
