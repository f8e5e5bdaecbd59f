"""Row-level validation of schema constraints. Nulls pass every rule except `required`."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    when,
)

from circulation.functions.text import utf16_width
from circulation.schema import DIGEST, DIGEST_BYTES, MONEY_RANGES, Field, Table


class Bound(NamedTuple):
    """A column constraint with its kind, measured value and violation condition."""

    column: str
    kind: str
    measured: Column
    broken: Column


def bounds(fields: Iterable[Field]) -> list[Bound]:
    """Build the text width, digest size and money range constraints for `fields`."""
    constraints = []
    for field in fields:
        if field.width:
            width = utf16_width(field.name)
            # UTF-8 byte length is an upper bound on UTF-16 length, so most values skip encoding.
            is_too_long = (octet_length(field.name) > field.width) & (
                width > field.width
            )
            constraints.append(Bound(field.name, "width", width, is_too_long))
        elif field.type == DIGEST:
            size = length(field.name)
            constraints.append(Bound(field.name, "digest", size, size != DIGEST_BYTES))
        elif field.type in MONEY_RANGES:
            amount = col(field.name)
            constraints.append(
                Bound(
                    field.name, "range", amount, ~is_in_money_range(amount, field.type)
                )
            )
    return constraints


def is_in_money_range(amount: Column, money_type: str) -> Column:
    return amount.between(*MONEY_RANGES[money_type])


def build_violation_conditions(table: Table) -> dict[str, Column]:
    """Build the table's 'required', 'bounds' and 'email' violation conditions, in that order."""
    violations = {
        "required": any_of(
            isnull(field.name) for field in table.fields if field.required
        ),
        "bounds": any_of(bound.broken for bound in bounds(table.fields)),
    }
    return violations | ({"email": bad_email()} if "email" in table.columns else {})


def bad_email(column: str = "email") -> Column:
    """Flag addresses that do not match `x@y.z`, where each part is non-empty."""
    # Matching the first eligible @ and dot is sufficient, so the regex needs no backtracking.
    return ~col(column).rlike(r"(?s)\A.[^@]*+@.[^.]*+\..")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def first_reason(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def all_reasons(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or null if there are none."""
    names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(names, lit(""))
