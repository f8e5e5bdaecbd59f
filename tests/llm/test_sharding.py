import zlib
from bisect import bisect_left
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from circulation.llm.queries import run_document_shards
from circulation.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_as_map, read_rows


def get_shard_sizes(rows, num_shards):
    """Return the row count of each shard, asserting that its slots are contiguous from 0."""
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    return [len(slots) for slots in slots_by_shard]


def test_shards_are_balanced_and_duplicate_texts_are_colocated(spark, sample, tmp_path):
    texts = [row["text"] for row in read_rows(sample, "documents")] + EDGE_CASE_TEXTS
    rows = run_document_shards(spark, write_corpus(tmp_path, texts)).collect()
    assert set(get_shard_sizes(rows, 24)) == {len(texts) // 24, len(texts) // 24 + 1}
    shards_by_content = defaultdict(set)
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 8, zlib.crc32(content))
        shards_by_content[content].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_content.values())


def test_rows_map_to_next_virtual_node_when_capacity_allows(spark):
    positions, owners = build_hash_ring(5, 3)
    df = spark.range(500).withColumn("at", xxhash64("id"))
    for row in assign_shards(df, 5, "id", "id", slack=5, virtual_nodes=3).collect():
        assert row.shard == owners[bisect_left(positions, row.at) % len(positions)]


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_overflows_to_next_shards_on_ring(spark):
    positions, owners = build_hash_ring(9)
    df = spark.range(900).withColumn("key", when(col("id") >= 300, col("id")))
    rows = assign_shards(df.withColumn("at", xxhash64("key")), 9, "key", "id").collect()
    assert get_shard_sizes(rows, 9) == [100] * 9
    hot_key_rows = sorted(row for row in rows if row.key is None)
    start = bisect_left(positions, hot_key_rows[0].at)
    ring_order = list(dict.fromkeys(owners[start:] + owners))
    assert [row.shard for row in hot_key_rows] == [
        shard for shard in ring_order[:3] for _ in range(100)
    ]


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(12_000)
    before, after = (
        collect_as_map(assign_shards(df, n, "id", "id"), "id", "shard")
        for n in (24, 25)
    )
    assert sum(before[key] != after[key] for key in before) < 0.1 * 12_000


def test_null_and_duplicate_rows_are_written_in_slot_order(spark, out):
    docs_df = with_clashing_columns(
        documents(spark, [(None, None)] * 4 + [(1, "a")] * 3)
    )
    sharded_df = assign_shards(docs_df, 3, "text", "doc_id")
    assert (
        sorted(get_shard_sizes(sharded_df.collect(), 3)) == [2, 2, 3]
        and sharded_df.columns == docs_df.columns
    )
    write_shards(sharded_df, out)
    slots = [
        pq.read_table(f"{out}/shard={shard}")["slot"].to_pylist() for shard in range(3)
    ]
    assert sorted(slots) == [[0, 1], [0, 1], [0, 1, 2]]


@pytest.mark.parametrize("count", [0, 5])
def test_fewer_documents_than_shards(spark, tmp_path, count):
    rows = run_document_shards(
        spark, write_corpus(tmp_path, ["same"] * count)
    ).collect()
    assert sorted(get_shard_sizes(rows, 24)) == [0] * (24 - count) + [1] * count
