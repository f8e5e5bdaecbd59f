"""Test search matching for a high-volume account, using synthetic titles and terms."""

import re
from random import Random
from string import ascii_lowercase

import pytest

from circulation.operators.patterns import TERM_COUNT_THRESHOLD, containment_join
from circulation.plans.search.log import search_conversion
from tests.support import create_df_from_columns, create_df, item, values


def test_high_daily_search_volume_shuffles_only_full_titles(spark, shuffled):
    rng = Random(1)
    titles = ["".join(rng.choices(ascii_lowercase, k=90)) for _ in range(2000)]
    terms = [
        "q",
        "zz",
        "abc",
        "no such title",
        *(t[40:50] for t in titles[: TERM_COUNT_THRESHOLD + 100]),
    ]
    actual, shuffle_bytes = shuffled(
        search_conversion,
        create_df(
            spark,
            "title_searches",
            [(n, "2023-03-01", 1, t) for n, t in enumerate(terms)],
        ),
        create_df(
            spark, "loans", [(n, 1, n, "2023-03-03") for n in range(len(titles))]
        ),
        create_df(
            spark,
            "catalogue",
            [item(n, item_title=title) for n, title in enumerate(titles)],
        ),
    )
    first_matches = [
        next((n for n, t in enumerate(titles) if term in t), None) for term in terms
    ]
    assert actual == [
        (seq, 1, n, None if n is None else 2) for seq, n in enumerate(first_matches)
    ]
    assert shuffle_bytes < 15 * sum(map(len, titles))


@pytest.mark.parametrize(
    ("wildcards", "tile_size"), [(False, 25), (True, 25), (True, 200)]
)
def test_tiled_join_returns_each_match_exactly_once(spark, wildcards, tile_size):
    rng = Random(2)

    def generate_strings(count, length_bound):
        lengths = [rng.randrange(length_bound) for _ in range(count)]
        return {"".join(rng.choices("aab🎵%_\n.", k=length)) for length in lengths}

    texts = sorted({"", "ab" * 40, "ab" * 30 + "c", *generate_strings(25, 20)})
    terms = sorted(
        {"", "%", "ab" * 35, *generate_strings(100, 7), *(text[1:12] for text in texts)}
    )
    joined_df = containment_join(
        create_df_from_columns(spark, term=terms),
        create_df_from_columns(spark, text=[None, *texts]),
        wildcards=wildcards,
        tile_size=tile_size,
    )
    wildcard_map = str.maketrans({"_": ".", "%": ".*"} if wildcards else {})
    patterns = {
        term: re.compile(re.escape(term).translate(wildcard_map), re.DOTALL)
        for term in terms
    }
    expected = [
        (term, text) for term in terms for text in texts if patterns[term].search(text)
    ]
    assert values(joined_df, "term", "text") == expected
