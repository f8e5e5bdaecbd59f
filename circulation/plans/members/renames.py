"""Detection of username and email changes that violate uniqueness when applied sequentially.

Order only matters for identifiers (usernames and emails) that multiple members own or request, so
only those members' renames are resolved sequentially. Throughout, `current_identifiers` holds their
current values and `pending` their unresolved renames, both normalised for comparison.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, min_by

from circulation.functions.rules import any_of, first_reason
from circulation.functions.text import folded
from circulation.operators.joins import flag_matches, skew_join
from circulation.operators.rows import (
    VALUE_KEY_COLUMNS,
    union_all,
    unpivot_normalized_values,
)
from circulation.operators.running import with_running_aggregates, total
from circulation.operators.turns import (
    assign_single_component,
    assign_components_and_slices,
    resolve_sequentially,
)
from circulation.plans.members.patches import (
    UNIQUE_MEMBER_COLUMNS,
    apply_compacted_patches,
    find_conflicting_identifiers,
    compact_patches,
    find_members_by_identifiers,
)
from circulation.sources.scratch import (
    drop_materialised,
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)


def find_rejected_renames(
    members: DataFrame, renames: DataFrame, rows_per_group: int
) -> DataFrame:
    """Return `(seq, refusal)` for each rename to an identifier another member owns at that point.

    If there are too many renames for one task, those with a known outcome are resolved in bulk. The
    rest are split once into connected components, each processed `rows_per_group` rows per pass.
    """
    conflicts = materialise(find_conflicting_identifiers(members, renames))
    normalised_columns = [folded(name).alias(name) for name in UNIQUE_MEMBER_COLUMNS]
    all_identifiers = union_all(
        [
            members.select("member_id", *normalised_columns),
            renames.select("member_id", *normalised_columns, col("seq").alias("turn")),
        ]
    )
    affected_rows, row_count = materialise_and_count(
        skew_join(
            all_identifiers,
            find_members_by_identifiers(all_identifiers, conflicts),
            "member_id",
        )
    )
    current_identifiers = affected_rows.filter(isnull("turn")).drop("turn")
    pending = affected_rows.filter(isnotnull("turn"))

    if row_count <= rows_per_group:
        outcomes = [
            resolve_sequentially(
                _with_identifier_owners(
                    assign_single_component(pending), current_identifiers
                ),
                _resolve_renames,
            )
        ]
    else:
        flagged = materialise(_flag_conflicts(pending, conflicts))
        blocked = materialise(_reject_blocked_renames(flagged, current_identifiers))
        pending = materialise(
            _drop_redundant_renames(flagged.join(blocked, "turn", "left_anti"))
        )
        outcomes = [
            blocked,
            *_resolve_in_slices(pending, current_identifiers, rows_per_group),
        ]
    return (
        union_all(outcomes)
        .filter(isnotnull("refusal"))
        .withColumnRenamed("turn", "seq")
    )


def _resolve_in_slices(
    pending: DataFrame, current_identifiers: DataFrame, rows_per_group: int
) -> Iterator[DataFrame]:
    """Resolve one slice of every component per pass and yield its outcomes.

    Renames and members are stored in slice order. Each pass reads only its own slice and keeps
    state only for members that later slices depend on, so a dependency chain takes linear work.
    """
    grouped = assign_components_and_slices(
        pending, _build_dependency_edges(pending, current_identifiers), rows_per_group
    )
    sliced, last_slice = materialise_and_aggregate(
        grouped.orderBy("slice", "turn"), F.max("slice")
    )
    member_ranges = materialise(
        _with_slice_range(current_identifiers, sliced).orderBy("first", "member_id")
    )
    state = member_ranges.limit(0)
    for slice_index in range(0 if last_slice is None else last_slice + 1):
        renames = sliced.filter(col("slice") == slice_index)
        previous_state = state
        state = state.unionByName(member_ranges.filter(col("first") == slice_index))
        yield (
            outcomes := resolve_sequentially(
                _with_identifier_owners(renames, state), _resolve_renames
            )
        )
        retained_state = state.filter(col("last") > slice_index)
        state = materialise(
            _apply_accepted_renames(retained_state, renames.join(outcomes, "turn"))
        )
        drop_materialised(previous_state)


def _with_slice_range(current_identifiers: DataFrame, sliced: DataFrame) -> DataFrame:
    """Add the `first` and `last` slice requesting any identifier the member owns or requests."""
    range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    requested = unpivot_normalized_values(
        sliced, ["member_id", "slice"], UNIQUE_MEMBER_COLUMNS
    )
    request_ranges = requested.withColumns(
        {"first": col("slice"), "last": col("slice")}
    )
    identifiers = unpivot_normalized_values(
        current_identifiers, ["member_id"], UNIQUE_MEMBER_COLUMNS
    ).unionByName(requested.drop("slice"))
    identifier_ranges = skew_join(
        identifiers,
        request_ranges.groupBy(VALUE_KEY_COLUMNS).agg(*range_aggs),
        VALUE_KEY_COLUMNS,
    )
    return current_identifiers.join(
        identifier_ranges.groupBy("member_id").agg(*range_aggs), "member_id"
    )


def _with_current_identifiers(
    pending: DataFrame, current_identifiers: DataFrame
) -> DataFrame:
    owned = current_identifiers.withColumnsRenamed(
        {name: f"own_{name}" for name in UNIQUE_MEMBER_COLUMNS}
    )
    return skew_join(pending, owned, "member_id")


def _with_identifier_owners(
    pending: DataFrame, current_identifiers: DataFrame
) -> DataFrame:
    """Add the initial state: the member's identifiers and each requested value's owner count."""
    renames = _with_current_identifiers(pending, current_identifiers)
    for name in UNIQUE_MEMBER_COLUMNS:
        owner_counts = current_identifiers.groupBy(name).agg(
            count("*").alias(f"{name}_holders")
        )
        renames = skew_join(renames, owner_counts, name, "left").fillna(
            {f"{name}_holders": 0}
        )
    return renames


def _resolve_renames(turns: Iterable[dict]) -> Iterator[tuple[int, str | None]]:
    identifiers_by_member: dict[int, dict] = {}
    owner_deltas = Counter()
    for rename in turns:
        owned = identifiers_by_member.setdefault(
            rename["member_id"], {n: rename[f"own_{n}"] for n in UNIQUE_MEMBER_COLUMNS}
        )
        requested = {
            name: rename[name]
            for name in UNIQUE_MEMBER_COLUMNS
            if rename[name] is not None
        }
        conflicts = [
            name
            for name, value in requested.items()
            if rename[f"{name}_holders"] + owner_deltas[name, value]
            > (1 if owned[name] == value else 0)
        ]
        if not conflicts:
            for name, value in requested.items():
                owner_deltas[name, owned[name]] -= 1
                owner_deltas[name, value] += 1
                owned[name] = value
        yield rename["turn"], f"{conflicts[0]}_taken" if conflicts else None


def _flag_conflicts(pending: DataFrame, conflicts: DataFrame) -> DataFrame:
    for name in UNIQUE_MEMBER_COLUMNS:
        values = conflicts.filter(col("column_name") == name).select(
            col("value").alias(name)
        )
        pending = flag_matches(pending, values, name, f"{name}_contested")
    return pending


def _reject_blocked_renames(
    flagged: DataFrame, current_identifiers: DataFrame
) -> DataFrame:
    """Bulk-reject renames that request an identifier before its owner could have released it."""
    renames = with_identifiers = _with_current_identifiers(flagged, current_identifiers)
    is_blocked = {}
    for name in UNIQUE_MEMBER_COLUMNS:
        is_change = isnotnull(name) & ~col(name).eqNullSafe(col(f"own_{name}"))
        first_changes = (
            with_identifiers.filter(is_change)
            .groupBy("member_id")
            .agg(F.min("turn").alias("move"))
        )
        ownership = (
            current_identifiers.join(first_changes, "member_id", "left")
            .groupBy(name)
            .agg(
                bool_or(isnull("move")).alias(f"{name}_kept"),
                F.max("move").alias(f"{name}_held_until"),
            )
        )
        renames = skew_join(renames, ownership, name, "left")
        is_still_owned = col(f"{name}_kept") | (col("turn") < col(f"{name}_held_until"))
        is_blocked[name] = is_change & is_still_owned
    rejection_reason = first_reason(
        {
            "username_taken": is_blocked["username"],
            "email_taken": is_blocked["email"] & ~col("username_contested"),
        }
    )
    return renames.select("turn", rejection_reason.alias("refusal")).filter(
        isnotnull("refusal")
    )


def _drop_redundant_renames(flagged: DataFrame) -> DataFrame:
    """Compact each member's runs of consecutive conflict-free renames, which always succeed.

    Within a run, only the first rename per set of columns can release a conflicting identifier.
    """
    has_conflict = any_of(col(f"{name}_contested") for name in UNIQUE_MEMBER_COLUMNS)
    runs = with_running_aggregates(
        flagged, ["member_id"], ["turn"], run=total(has_conflict.cast("int"))
    )
    group_keys = [
        "member_id",
        "run",
        has_conflict,
        *[isnull(name) for name in UNIQUE_MEMBER_COLUMNS],
    ]
    first_values = [
        min_by(column, "turn").alias(column)
        for column in ("turn", *UNIQUE_MEMBER_COLUMNS)
    ]
    return (
        runs.groupBy(group_keys)
        .agg(*first_values)
        .select("turn", "member_id", *UNIQUE_MEMBER_COLUMNS)
    )


def _build_dependency_edges(
    pending: DataFrame, current_identifiers: DataFrame
) -> DataFrame:
    """Build edges linking renames that share a member or an identifier one of them requests."""
    requested = unpivot_normalized_values(pending, ["turn"], UNIQUE_MEMBER_COLUMNS)
    owners = skew_join(
        pending.select("turn", "member_id"), current_identifiers, "member_id"
    )
    owned = unpivot_normalized_values(owners, ["turn"], UNIQUE_MEMBER_COLUMNS)
    member_edges = pending.selectExpr(
        "turn", "'member' AS column_name", "string(member_id) AS value"
    )
    return union_all(
        [
            member_edges,
            requested,
            skew_join(
                owned, requested.select(VALUE_KEY_COLUMNS).distinct(), VALUE_KEY_COLUMNS
            ),
        ]
    )


def _apply_accepted_renames(
    current_identifiers: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return each member's identifiers after applying the accepted renames."""
    accepted = resolved.filter(isnull("refusal")).withColumnRenamed("turn", "seq")
    return apply_compacted_patches(
        current_identifiers, compact_patches(accepted, UNIQUE_MEMBER_COLUMNS)
    )
