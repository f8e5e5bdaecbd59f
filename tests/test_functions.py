"""Boundary-value tests for column expressions."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from circulation.functions import conversions
from circulation.functions.checksums import table_checksum
from circulation.functions.rules import bad_email
from circulation.functions.text import folded, title_matches_sql, trigrams, utf16_width
from circulation.schema import REPAYMENTS
from circulation.sources.dumps import parse_lines
from tests.support import create_df_from_columns, create_df

CASES = [
    (
        conversions.to_date,
        {
            "2021- 08-01": date(2021, 8, 1),
            "2004": date(2004, 1, 1),
            "0001-1-2": date(1, 1, 2),
        }
        | dict.fromkeys(
            ["", "nonsense", "2022-02-30", "0000", "2022-02", "2022-02-01\n", None]
        ),
    ),
    (
        conversions.to_time,
        {
            " 2023-03-12 02:30": datetime(2023, 3, 12, 2, 30),
            "2023-03-12": datetime(2023, 3, 12),
        }
        | dict.fromkeys(
            ["2023-03-12 24:00", "2023-03-12T10:00", "2023-03-12 10:00:00.5", "2023"]
        ),
    ),
    (
        conversions.to_money,
        {
            "0.12345": Decimal("0.1235"),
            " -0.00005 ": Decimal("-0.0001"),
            "7": Decimal(7),
        }
        | dict.fromkeys(["1,20", "1e3", ".5", "5.", "+1", "1" * 15]),
    ),
    (
        conversions.to_id,
        {" 007 ": 7, "9" * 18: 10**18 - 1}
        | dict.fromkeys(["", "-1", "1.0", "9" * 19, "٣", "\t1"]),
    ),
    (
        conversions.to_digest,
        {"aB01": b"\xab\x01"} | dict.fromkeys(["", "abc", " ab", "zz"]),
    ),
    (utf16_width, {"": 0, "é ": 2, "🎵": 2, None: None}),
    (folded, {"ÉA  ": "éa", " A\t": " a\t"}),
    (trigrams, {"ab": [], "a🎵\nb": ["a🎵\n", "🎵\nb"], "aaaa": ["aaa"]}),
    (
        lambda _: bad_email("text"),
        {"a@b.c": False, "a b@@c..d": False, "\n@\n.\n": False, None: None}
        | dict.fromkeys(["@b.c", "a@.c", "a@b.", "a@b", "", "a.b@c"], True),
    ),
]


@pytest.mark.parametrize("function, expected", CASES)
def test_boundary_values(spark, function, expected):
    result_df = create_df_from_columns(spark, text=expected).select(
        "text", function(col("text"))
    )
    assert dict(result_df.collect()) == expected


SPECIAL_CHAR_TEXT = st.text("aAb%_\\.[]()*$^{|?+\n🎵", max_size=6)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(SPECIAL_CHAR_TEXT, min_size=20, max_size=40))
def test_title_matching_agrees_with_reference_regex(spark, texts):
    def matches_regex(title, term):
        parts = [{"%": ".*", "_": "."}.get(c) or re.escape(c) for c in term.lower()]
        return re.search("".join(parts), title.lower(), re.DOTALL) is not None

    titles, terms = zip(*[(title, term) for title in texts for term in texts])
    pairs_df = create_df_from_columns(spark, title=titles, term=terms)
    for title, term, is_match in pairs_df.selectExpr(
        "*", title_matches_sql("title", "term")
    ).collect():
        assert is_match == matches_regex(title, term)


def test_many_wildcards_do_not_backtrack(spark):
    df = create_df_from_columns(spark, title=["a" * 5000], term=["a%" * 200 + "b"])
    assert df.filter(title_matches_sql("title", "term")).count() == 0


def test_checksum_detects_small_changes_and_ignores_row_order(spark):
    def compute_checksum(*rows):
        patches_df = create_df(spark, "member_patches", rows)
        return patches_df.agg(table_checksum(patches_df.columns)).first()[0]

    row = {"seq": 1, "patched_at": "2023-01-01", "address_2": "a"}
    other = {"seq": 2}
    changes = [
        {},
        {"address_2": "A"},
        {"address_2": "a "},
        {"city": ""},
        {"address_2": None, "city": "a"},
        {"address_2": "", "city": "a"},
        {"patched_at": "2023-01-01 00:00:00.000001"},
    ]
    checksums = [compute_checksum(row | change, other) for change in changes]
    checksums += [
        compute_checksum(),
        compute_checksum(row),
        compute_checksum(row, other, other, other),
    ]
    assert len(set(checksums)) == len(checksums)
    assert compute_checksum(other, row) == checksums[0]


def test_well_formed_payload_requires_single_complete_json_object(spark):
    # Synthetic malformed payloads.
    malformed = [
        "",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += ['{"a": 1,}', '{"a": 01.5}', '{"a": 1.5.5}', '{"a": "b"', None]
    expected_amounts = {
        " {} ": None,
        '{"Amount_Repaid": "1"}': None,
        '{"amount_repaid": true}': "true",
        '{"x": "a\\": 1.5", "amount_repaid": 12345678.90}': "12345678.90",
        '{"amount_repaid": "vol: 1.50"}': "vol: 1.50",
    }
    dump_df = create_df(
        spark,
        "branch_dump",
        [(1, 1, "repayments", p) for p in [*malformed, *expected_amounts]],
    )
    parsed_df = parse_lines(dump_df, REPAYMENTS).filter("well_formed")
    assert (
        dict(parsed_df.select("payload", "amount_repaid").collect()) == expected_amounts
    )
