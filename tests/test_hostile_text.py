"""Tests with adversarial text crafted to cause catastrophic backtracking or bypass a parser."""

import re
from itertools import product

from pyspark.sql.functions import col, least

from circulation.functions.rules import bad_email
from circulation.functions.text import matches_like_pattern
from circulation.plans.search import titles
from circulation.schema import LOANS
from circulation.sources.dumps import parse_lines
from tests.support import (
    create_df_from_columns,
    create_df,
    item,
    collect_as_map,
    values,
)


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_email_check_matches_like_pattern_in_linear_time(spark):
    emails_df = create_df_from_columns(spark, email=generate_all_strings("@.\n🎵", 6))
    assert emails_df.filter(bad_email() == col("email").like("%_@_%._%")).count() == 0
    assert (
        create_df_from_columns(spark, email=["@" * 1_000_000])
        .filter(bad_email())
        .count()
        == 1
    )


def test_pattern_matching_agrees_with_ilike_in_linear_time(spark):
    patterns = ["", "%", "a", "a%", "%A", "a%%_.", "_%a.%a", "%. %"]
    parity_checks = [
        matches_like_pattern("text", pattern) == col("text").ilike(pattern)
        for pattern in patterns
    ]
    assert (
        create_df_from_columns(spark, text=generate_all_strings("A. 🎵", 5))
        .filter(~least(*parity_checks))
        .count()
        == 0
    )
    worst_case_predicate = matches_like_pattern("text", "%a%a%a%a%b")
    assert (
        create_df_from_columns(spark, text=["a" * 100_000])
        .filter(worst_case_predicate)
        .count()
        == 0
    )


def test_payload_cannot_escape_enclosing_json_array(spark):
    injection_payload = '{"loan_id":"x"}, {"end_of_payload":""}] junk'
    dump_df = create_df(
        spark,
        "branch_dump",
        [(1, 1, "loans", injection_payload), (2, 1, "loans", "{}")],
    )
    assert collect_as_map(parse_lines(dump_df, LOANS), "seq", "well_formed") == {
        1: False,
        2: True,
    }


def test_batch_search_avoids_cross_joining_terms_and_titles(spark, monkeypatch):
    long_title = " ".join(f"word{number}" for number in range(100))
    item_titles = ["", "ab", "abc", "🎵b", long_title, long_title[:400]]
    terms = [
        "",
        "%",
        "__",
        "_%_%_",
        "_" * 999,
        "_b",
        long_title[250:270],
        long_title[340:420],
        "word7%d99",
    ]
    joined_terms = []
    original_join = titles.containment_join

    def spy_join(terms_df, *args, **kwargs):
        joined_terms.extend(values(terms_df, "term"))
        return original_join(terms_df, *args, **kwargs)

    monkeypatch.setattr(titles, "containment_join", spy_join)
    result_df = titles.title_search_batch(
        create_df(
            spark,
            "title_searches",
            [(seq, None, None, t) for seq, t in enumerate(terms)],
        ),
        create_df(
            spark,
            "catalogue",
            [
                item(item_id, item_title=title)
                for item_id, title in enumerate(item_titles)
            ],
        ),
    )
    patterns = [term.replace("_", ".").replace("%", ".*") for term in terms]
    hits = [
        [item_id for item_id, title in enumerate(item_titles) if re.search(p, title)]
        for p in patterns
    ]
    expected = [
        (seq, len(item_ids), min(item_ids, default=None))
        for seq, item_ids in enumerate(hits)
    ]
    assert sorted(result_df.collect()) == expected and joined_terms == sorted(terms[5:])
