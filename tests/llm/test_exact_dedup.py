import pytest
from pyspark.sql.functions import length

from circulation.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from circulation.llm.expected import EXACT_DUPLICATES_SQL
from circulation.llm.queries import run_exact_duplicates
from circulation.sources.folders import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    query_documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_as_dicts, get_query_plan, values

TEXTS = [
    *EDGE_CASE_TEXTS,
    "two words ",
    "Two  words",
    *["hot"] * 40,
    *EDGE_CASE_TEXTS[4:9],
    "own",
    "one",
]


def test_duplicate_groups_match_reference_sql(spark, sample, tmp_path):
    long_text = generate_text(1, 60_000)
    for root in (
        sample,
        write_corpus(tmp_path, [*TEXTS, long_text, long_text + "!", long_text]),
    ):
        actual = collect_as_dicts(run_exact_duplicates(spark, root))
        assert_same_rows(actual, query_documents(root, EXACT_DUPLICATES_SQL))


@pytest.mark.parametrize("salted_digests", [0, 1, 100])
def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, salted_digests):
    weak_hash_options = {
        "digest": lambda content: length(content) % 3,
        "salted_digests": salted_digests,
    }
    actual = find_duplicate_groups(
        documents(spark, TEXTS), salts=2, **weak_hash_options
    ).drop("digest")
    sql = f"SELECT * EXCLUDE (text_sha256) FROM ({EXACT_DUPLICATES_SQL})"
    assert_same_rows(
        collect_as_dicts(actual), query_documents(write_corpus(tmp_path, TEXTS), sql)
    )


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [(2, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b")]
    rows += [(2, "c"), (1, "c"), (5, None)]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns
        and values(deduplicated, "digest") == ["mine"] * 4
    )
    assert {row[:2] for row in deduplicated.collect()} == {
        (2, "a"),
        (None, "b"),
        (1, "c"),
        (5, None),
    }


def test_query_plans_have_no_python_udfs_or_windows(spark, tiny, monkeypatch):
    plans, original_write = [], Folder.write

    def spy_write(folder, name, rows):
        plans.append(get_query_plan(rows))
        return original_write(folder, name, rows)

    monkeypatch.setattr(Folder, "write", spy_write)
    plans.append(get_query_plan(run_exact_duplicates(spark, tiny)))
    assert not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow", "Window")
    )


def test_empty_table_returns_no_groups(spark, tmp_path):
    assert run_exact_duplicates(spark, write_corpus(tmp_path, [])).count() == 0
