"""Volume tests for batch title search, using synthetic titles and terms."""

import re
from functools import partial
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest

from circulation.operators.patterns import containment_join
from circulation.plans.search.titles import title_search_batch
from tests.support import create_df_from_columns, create_df, item, values


def test_does_not_shuffle_title_substrings_or_matches(spark, shuffled):
    rng = Random(1)
    titles = ["".join(rng.choices(ascii_lowercase, k=90)) for _ in range(2000)]
    terms = [
        *ascii_lowercase,
        "ab",
        "a_c",
        "xyz",
        "ab%cd",
        *(t[9:19] for t in titles[:50]),
    ]
    actual, shuffle_bytes = shuffled(
        title_search_batch,
        create_df(
            spark,
            "title_searches",
            [(n, None, None, term) for n, term in enumerate(terms)],
        ),
        create_df(
            spark,
            "catalogue",
            [item(n, item_title=title) for n, title in enumerate(titles)],
        ),
    )
    patterns = [re.compile(term.replace("_", ".").replace("%", ".*")) for term in terms]
    matches = [
        [n for n, title in enumerate(titles) if p.search(title)] for p in patterns
    ]
    assert actual == [
        (seq, len(ids), min(ids, default=None)) for seq, ids in enumerate(matches)
    ]
    assert shuffle_bytes < 10 * sum(map(len, titles))


@pytest.mark.parametrize("tile_size", [1000, 200], ids=["few shelves", "many shelves"])
def test_shuffle_scales_linearly_with_total_input_size(spark, shuffled, tile_size):
    rng, shuffle_sizes = Random(3), []
    words = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    for count in (1000, 4000):
        terms, titles = rng.sample(words, count), rng.sample(words, count)
        actual, shuffle_bytes = shuffled(
            partial(containment_join, wildcards=True, tile_size=tile_size),
            create_df_from_columns(spark, term=terms),
            create_df_from_columns(spark, text=titles),
        )
        assert actual == [(word, word) for word in sorted(set(terms) & set(titles))]
        shuffle_sizes.append(shuffle_bytes)
    assert shuffle_sizes[1] < 5 * shuffle_sizes[0]


@pytest.mark.parametrize("rows_per_batch", [1, 7])
def test_returns_each_match_exactly_once_across_arrow_batches(
    spark, settings, rows_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    rng = Random(4)

    def generate_grouped_strings(length_bound, **group_counts):
        groups = [group for group, count in group_counts.items() for _ in range(count)]
        texts = [
            "".join(rng.choices("aab🎵%_", k=rng.randrange(length_bound)))
            for _ in groups
        ]
        return sorted(set(zip(groups, texts)))

    terms = generate_grouped_strings(7, busy=200, quiet=30, one_title=60, no_titles=10)
    titles = generate_grouped_strings(15, busy=20, quiet=150, one_title=1, no_terms=10)
    joined_df = containment_join(
        create_df_from_columns(spark, **dict(zip(("group", "term"), zip(*terms)))),
        create_df_from_columns(spark, **dict(zip(("group", "text"), zip(*titles)))),
        on=["group"],
        wildcards=True,
        few_terms=0,
        tile_size=30,
    )
    assert values(joined_df, "group", "term", "text") == [
        (group, term, title)
        for (group, term), (title_group, title) in product(terms, titles)
        if group == title_group
        and re.search(term.replace("_", ".").replace("%", ".*"), title)
    ]
