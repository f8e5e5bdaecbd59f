"""Counts that describe a text, as built-in expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from circulation.llm.frames import WHITESPACE

_WINDOW = 3
_POSITION_BITS = 32


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, even where `use` reads it for each array element."""
    return transform(array(value), lambda known: use(known))[0]


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def build_text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Every measure by name, and the `text` and `words` themselves for rules of other kinds."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    letterless = rf"(?<![^{WHITESPACE}])[^{WHITESPACE}\p{{L}}]++(?![^{WHITESPACE}])"
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(text, lit(letterless)),
        "n_lines": size(lines),
        "n_dup_lines": bind_once(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": when(
            size(words) > _WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    }
    return {"text": text, "words": words} | {
        n: count.cast("bigint") for n, count in counts.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that the text holds more than once.

    Windows are first sorted as numbers, with a hash above their position. Only those beside an
    equal hash, which in prose are few, are then spelled out and compared in full.
    """

    def window(start: Column) -> list[Column]:
        return [words[start], *[words[start + step] for step in range(1, _WINDOW)]]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    numbers = transform(
        sequence(lit(0), size(words) - _WINDOW),
        lambda start: shiftleft(xxhash64(*window(start)), _POSITION_BITS).bitwiseOR(
            start
        ),
    )
    suspects = _filter_duplicate_keys(
        numbers, lambda number: shiftright(number, _POSITION_BITS)
    )
    repeats = _filter_duplicate_keys(
        transform(suspects, spelled), lambda found: found["words"]
    )
    covered = transform(
        repeats, lambda r: sequence(r["start"], r["start"] + (_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose `key`, by which they sort, is also that of another."""

    def beside_equal(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return key(item).isin(key(get(ordered, at - 1)), key(get(ordered, at + 1)))

        return F.filter(ordered, has_twin)

    return bind_once(sort_array(items), beside_equal)
