"""Resolve unique constraint conflicts with the same result as sequential inserts.

A `turn` identifies a transaction, such as an application or a batch, that claims several values
atomically. A rejected transaction reserves no values, so keeping the first claim on each value is
not enough: of the transactions (a, x), (a, y) and (b, y), the first and the third are accepted.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    nullif,
    when,
)

from circulation.functions.rules import all_reasons
from circulation.operators.components import connected_components
from circulation.operators.joins import skew_join
from circulation.operators.rows import (
    VALUE_KEY_COLUMNS,
    top_n_per_group,
    union_all,
    unpivot_normalized_values,
)
from circulation.operators.turns import (
    ROWS_PER_GROUP,
    assign_single_component,
    earliest_of_each_group,
    resolve_sequentially,
)
from circulation.sources.scratch import materialise, materialise_and_count


def find_unique_conflicts(
    incoming: DataFrame, existing: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the `seq` of each incoming row that would violate a unique constraint on `columns`.

    Rows are checked as if inserted into `existing` in `seq` order. `clashes` is a comma-separated
    list with `COLUMN_taken` for each conflicting column.
    """
    claims = unpivot_normalized_values(
        incoming, [col("seq").cast("bigint").alias("turn")], columns
    )
    rejected = find_rejected_claims(
        claims, unpivot_normalized_values(existing, [], columns)
    )
    conflict_flags = {
        f"{column}_taken": bool_or(col("column_name") == column) for column in columns
    }
    return rejected.groupBy(col("turn").alias("seq")).agg(
        all_reasons(conflict_flags).alias("clashes")
    )


def find_rejected_claims(
    claims: DataFrame, existing: DataFrame, rows_per_group: int = ROWS_PER_GROUP
) -> DataFrame:
    """Return the claims `(turn, column_name, value)` whose value is already taken, in turn order.

    A value is taken if it is in `existing` or belongs to an earlier accepted turn. A turn is
    accepted if none of its claims is rejected. A turn must not claim the same value twice.
    """
    contested, claim_count = materialise_and_count(_contested(claims, existing))
    blocked_turns = contested.filter("is_held").select("turn").distinct()
    candidates = skew_join(contested, blocked_turns, "turn", "left_anti").drop(
        "is_held"
    )
    accepted = _find_accepted_turns(candidates, claim_count, rows_per_group)
    owners = skew_join(contested, accepted, "turn").select(
        *VALUE_KEY_COLUMNS, col("turn").alias("owner")
    )
    rejected = skew_join(contested, owners, VALUE_KEY_COLUMNS, "left").filter(
        "is_held OR owner < turn"
    )
    return rejected.select("turn", *VALUE_KEY_COLUMNS)


def _contested(claims: DataFrame, existing: DataFrame) -> DataFrame:
    """Return claims on existing or repeatedly claimed values. No other claim can conflict."""
    contested_values = (
        union_all([claims, existing.select(VALUE_KEY_COLUMNS)])
        .groupBy(VALUE_KEY_COLUMNS)
        .agg(count("turn").alias("claims"), bool_or(isnull("turn")).alias("is_held"))
        .filter("claims > 1 OR (claims = 1 AND is_held)")
    )
    return skew_join(claims, contested_values.drop("claims"), VALUE_KEY_COLUMNS)


def _find_accepted_turns(
    pending: DataFrame, claim_count: int, rows_per_group: int
) -> DataFrame:
    """Return the accepted turns, resolving simple conflicts in bulk and the rest sequentially.

    `claim_count` is an upper bound on the number of pending claims.
    """
    accepted = []
    while claim_count > rows_per_group:
        accepted.append(materialise(_accept_turns_in_bulk(pending, rows_per_group)))
        pending, claim_count = materialise_and_count(
            _filter_pending_claims(pending, accepted[-1])
        )
        if claim_count > rows_per_group:
            accepted.append(
                _resolve_sequentially(
                    earliest_of_each_group(pending, pending, rows_per_group)
                )
            )
            pending, claim_count = materialise_and_count(
                _filter_pending_claims(pending, accepted[-1])
            )
    return union_all(
        [*accepted, _resolve_sequentially(assign_single_component(pending))]
    )


def _accept_turns_in_bulk(claims: DataFrame, rows_per_group: int) -> DataFrame:
    """Accept turns with no earlier conflict, and every second turn in the chains they start.

    A turn that conflicts with exactly one earlier turn (its parent) is accepted if and only if
    that parent is rejected. If the parent also has a single parent, the turn therefore has the
    same outcome as that grandparent. Connected components propagate the outcome along a chain of
    any length in a logarithmic number of passes.
    """
    turns = materialise(_find_earlier_conflicts(claims))
    roots = turns.filter("is_leader").select("turn")
    parent_links = turns.filter(isnotnull("only_rival")).select("turn", "only_rival")
    grandparent_links = skew_join(
        parent_links, parent_links.toDF("only_rival", "ally"), "only_rival"
    )
    links = grandparent_links.select(
        explode(array("turn", "ally")).alias("turn"), "ally"
    )
    components = connected_components(links, "turn", rows_per_group)
    return roots.union(
        skew_join(components, roots.toDF("component"), "component")
        .filter("turn != component")
        .select("turn")
    )


def _find_earlier_conflicts(claims: DataFrame) -> DataFrame:
    """Summarise each turn's earlier conflicts: `is_leader` if none, `only_rival` if exactly one."""
    earliest_turns = (
        top_n_per_group(claims, VALUE_KEY_COLUMNS, ["turn"], 2)
        .groupBy(VALUE_KEY_COLUMNS)
        .agg(F.min("turn").alias("first"), F.max("turn").alias("second"))
    )
    prior_turn = nullif(col("first"), col("turn"))
    has_one_conflict = (F.min(prior_turn) == F.max(prior_turn)) & bool_and(
        col("turn") <= col("second")
    )
    return (
        skew_join(claims, earliest_turns, VALUE_KEY_COLUMNS)
        .groupBy("turn")
        .agg(
            (count(prior_turn) == 0).alias("is_leader"),
            when(has_one_conflict, F.min(prior_turn)).alias("only_rival"),
        )
    )


def _filter_pending_claims(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the claims of turns that are neither accepted nor in conflict with an accepted turn."""
    taken_values = skew_join(claims, accepted, "turn").select(VALUE_KEY_COLUMNS)
    resolved_turns = (
        skew_join(claims, taken_values, VALUE_KEY_COLUMNS).select("turn").distinct()
    )
    return skew_join(claims, resolved_turns, "turn", "left_anti")


def _resolve_sequentially(grouped_claims: DataFrame) -> DataFrame:
    return (
        resolve_sequentially(grouped_claims, _resolve_first_come_first_served)
        .filter(isnull("refusal"))
        .select("turn")
    )


def _resolve_first_come_first_served(
    claims: Iterable[dict],
) -> Iterator[tuple[int, str | None]]:
    taken_values = set()
    for turn, rows in groupby(claims, itemgetter("turn")):
        requested_values = {(row["column_name"], row["value"]) for row in rows}
        if taken_values.isdisjoint(requested_values):
            taken_values |= requested_values
            yield turn, None
        else:
            yield turn, "taken"
