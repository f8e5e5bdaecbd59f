from random import Random

from pyspark.sql.functions import length, repeat, sha2

from circulation.llm.expected import RULE_VERDICTS_SQL
from circulation.llm.quality_rules import (
    BASE_RULES,
    RULES,
    Rule,
    apply_rules,
    drop_rejected,
    estimate_rules,
)
from circulation.llm.queries import run_rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    query_documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    collect_as_map,
    get_query_plan,
    read_rows,
    values,
)

WORDS = generate_text(1).split()
# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(WORDS[:49]),
    "repeated_words": " ".join(WORDS[:30] * 2),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "stuvwxyz"),
    "long_words": " ".join(word * 4 for word in WORDS),
    "symbols": " ".join(word + "#" for word in WORDS),
    "duplicate_lines": "".join(
        f"{word} {word}{i}\nmenu\nmenu\n" for i, word in enumerate(WORDS)
    ),
    "capitals": " ".join(WORDS).upper(),
    "words_without_letters": " ".join(
        f"{word} {1000 + i}" for i, word in enumerate(WORDS)
    ),
}


def test_metrics_and_verdicts_match_reference_sql(spark, tiny, tmp_path):
    rng = Random(1)
    repetitive_texts = [
        "".join(rng.choices("abc \n\r", k=rng.randrange(300))) for _ in range(100)
    ]
    long_text = generate_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *repetitive_texts,
        "a a a a",
        long_text,
        f"{long_text} {long_text[:900]}",
    ]
    for root in (tiny, write_corpus(tmp_path, texts)):
        verdicts_df = run_rule_verdicts(spark, root)
        assert not any(
            node in get_query_plan(verdicts_df)
            for node in ("Python", "Arrow", "Exchange")
        )
        assert_same_rows(
            collect_as_dicts(verdicts_df), query_documents(root, RULE_VERDICTS_SQL)
        )


def test_each_rule_rejects_matching_low_quality_text(spark):
    verdicts_df = apply_rules(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), " ".join(WORDS[:50])])
    )
    assert collect_as_map(verdicts_df, "doc_id", "rejected_by") == dict(
        enumerate([*LOW_QUALITY_TEXTS, None])
    )


def test_keeps_exactly_the_clean_documents_that_pass_base_rules(spark, sample):
    verdicts = {row.doc_id: row for row in run_rule_verdicts(spark, sample).collect()}
    for label in read_rows(sample, "labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict.kept == (label["quality"] == 1 and not verdict.base_failed)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(metrics):
        return length(sha2(repeat(metrics["text"], 3000), 512)) > 0

    rules = [
        Rule("never", lambda metrics: metrics["n_words"] < 0),
        Rule(
            "dear",
            lambda metrics: expensive_predicate(metrics) & (metrics["n_words"] < 100),
        ),
        Rule("cheap", lambda metrics: metrics["n_words"] < 50),
    ]
    docs_df = documents(
        spark, [generate_text(n_words, n_words) for n_words in range(200)]
    )
    actual = [(e.rule.name, e.selectivity) for e in estimate_rules(docs_df, rules)]
    assert actual == [("cheap", 0.25), ("dear", 0.5), ("never", 0)]


def test_rules_short_circuit_after_first_rejection(spark):
    divide_by_zero_rule = Rule("ratio", lambda metrics: 1 / metrics["n_words"] > 1)
    docs_df = documents(spark, ["", generate_text(1)])
    filtered_df = drop_rejected(
        docs_df, [BASE_RULES[0], divide_by_zero_rule], sample_rows=0
    )
    assert values(filtered_df, "doc_id") == [1]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = with_clashing_columns(
        documents(
            spark, [(None, generate_text(1)), (None, generate_text(1)), (1, None)]
        )
    )
    assert (
        drop_rejected(docs_df, RULES).collect()
        == docs_df.filter("doc_id IS NULL").collect()
    )


def test_empty_table_returns_no_verdicts(spark, tmp_path):
    assert run_rule_verdicts(spark, write_corpus(tmp_path, [])).count() == 0
