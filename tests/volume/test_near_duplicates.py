"""Volume test using similar synthetic titles, mostly below the near-duplicate threshold."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

from circulation.plans.catalogue.near_duplicates import near_duplicate_titles
from tests.support import create_df, item


def test_shuffle_scales_linearly_with_title_count(spark, shuffled):
    rng = Random(1)
    prefixes = ["".join(rng.choices(ascii_lowercase, k=30)) for _ in range(10)]
    titles = [
        prefix + "".join(rng.choices(ascii_lowercase, k=6)) for prefix in prefixes * 200
    ]
    titles = [title + "s" for title in titles[:5]] + titles
    catalogue = [item(n, item_title=title) for n, title in enumerate(titles)]
    _, subset_bytes = shuffled(
        near_duplicate_titles, create_df(spark, "catalogue", catalogue[:500])
    )
    actual, full_bytes = shuffled(
        near_duplicate_titles, create_df(spark, "catalogue", catalogue)
    )
    trigrams = {
        title: {title[n : n + 3] for n in range(len(title) - 2)}
        for title in sorted(titles)
    }
    expected = []
    for a, b in combinations(trigrams, 2):
        overlap = len(trigrams[a] & trigrams[b])
        if (
            jaccard := overlap / (len(trigrams[a]) + len(trigrams[b]) - overlap)
        ) >= 0.8:
            expected.append((a, b, jaccard, 1, 1))
    assert actual == expected != []
    assert full_bytes < 4.4 * subset_bytes
