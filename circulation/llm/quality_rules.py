"""Quality rules as a short-circuit cascade, in built-in functions only.

A document is kept if no rule rejects it. The rules are timed on a sample and then tried in order
of rejections per nanosecond, and a document is not measured further once one has rejected it.
The sample decides only that order, never a verdict.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    reflect,
    struct,
    when,
)

from circulation.llm.frames import (
    coalesce_to_empty,
    filter_by_struct,
    with_struct_fields,
)
from circulation.llm.text_measures import bind_once, build_text_measures, extract_words

SAMPLE_ROWS = 2000

Measures = Mapping[str, Column]


class Rule(NamedTuple):
    """`rejects` builds a condition from the measures of a text. A null condition passes."""

    name: str
    rejects: Callable[[Measures], Column]


class RuleEstimate(NamedTuple):
    """What a rule did on the sample: the share that it rejected and its time per document."""

    rule: Rule
    selectivity: float
    nanoseconds: float


def over(percent: int, part: str, whole: str) -> Callable[[Measures], Column]:
    return lambda measures: 100 * measures[part] > percent * measures[whole]


def under(percent: int, part: str, whole: str) -> Callable[[Measures], Column]:
    return lambda measures: 100 * measures[part] < percent * measures[whole]


BASE_RULES = (
    Rule("too_few_words", lambda measures: measures["n_words"] < 50),
    Rule("repeated_words", over(50, "n_repeat_words", "n_words")),
)
# After the filters of Rae et al. (2021), without those that suit only English.
RULES = (
    *BASE_RULES,
    Rule("short_words", under(300, "word_chars", "n_words")),
    Rule("long_words", over(1000, "word_chars", "n_words")),
    Rule("symbols", over(10, "n_symbols", "n_words")),
    Rule("duplicate_lines", over(50, "n_dup_lines", "n_lines")),
    Rule("capitals", over(50, "n_capitals", "word_chars")),
    Rule("words_without_letters", over(30, "n_letterless_words", "n_words")),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, the name of the rule that the row was `rejected_by`, and the measures `report`.

    Reported measures are computed for every row, once, and the rules reuse them. Where several
    rules would reject a row, the one that is named depends on the measured order. A null or
    empty text has no words. Rows are judged one by one, whatever their other columns hold.
    """
    return with_struct_fields(
        docs, _build_rule_cascade(docs, rules, report, text, sample_rows)
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows that `apply_rules` keeps, with all their columns unchanged."""
    verdict = _build_rule_cascade(docs, rules, (), text, sample_rows)
    return filter_by_struct(docs, verdict, lambda found: found["kept"])


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Try every rule on about `sample_rows` rows, and order them by rejections per cost.

    Each rule is timed between two readings of the executor's clock, which leaves out the cost of
    scheduling and scanning. Of rules that reject nothing, the cheapest comes first.
    """

    def trials(measures: Measures) -> Column:
        clock = reflect(lit("java.lang.System"), lit("nanoTime"))
        hits = [rule.rejects(measures).alias("hit") for rule in rules]
        return array(
            *[struct(clock.alias("began"), hit, clock.alias("end")) for hit in hits]
        )

    if not rules:
        return []
    sample = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    tried = sample.select(
        posexplode(_evaluate_with_measures(text, report, trials)).alias("rule", "trial")
    )
    totals = tried.groupBy("rule").agg(
        count_if("trial.hit") / count("*"),
        avg(col("trial.end").cast("bigint") - col("trial.began").cast("bigint")),
    )
    seen = {index: figures for index, *figures in totals.collect()}
    estimates = [
        RuleEstimate(rule, *seen.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda e: (-e.selectivity / max(e.nanoseconds, 1), e.nanoseconds)
    )


def _build_rule_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str],
    text: str,
    sample_rows: int,
) -> Column:
    ordered = [
        found.rule for found in estimate_rules(docs, rules, report, text, sample_rows)
    ]

    def verdict(measures: Measures) -> Column:
        # Coalesce evaluates its arguments in turn and stops at the first that is not null.
        hits = [when(rule.rejects(measures), rule.name) for rule in ordered]
        reported = [measures[name].alias(name) for name in report]
        return bind_once(
            coalesce(*hits, lit(None).cast("string")),
            lambda hit: struct(
                *reported, hit.alias("rejected_by"), hit.isNull().alias("kept")
            ),
        )

    return _evaluate_with_measures(text, report, verdict)


def _evaluate_with_measures(
    text: str, report: Sequence[str], use: Callable[[Measures], Column]
) -> Column:
    """`use(measures)`, with the words and the reported measures computed once beforehand."""

    def from_words(words: Column) -> Column:
        lazy = build_text_measures(coalesce_to_empty(text), words)
        if not report:
            return use(lazy)
        reported = struct(*[lazy[name].alias(name) for name in report])
        return bind_once(
            reported, lambda known: use(lazy | {name: known[name] for name in report})
        )

    return bind_once(extract_words(coalesce_to_empty(text)), from_words)
