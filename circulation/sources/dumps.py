"""Parse and serialise branch exports: JSON lines that each target one of the five stored tables."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from circulation.functions.conversions import format_field
from circulation.schema import Field, Table

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_payload"

# Captures the next unquoted numeric value, skipping over string literals.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?[0-9]))*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)
# A much cheaper prefilter that matches every line with an unquoted fraction or exponent.
_UNQUOTED_FRACTION_PREFILTER = r"\A(?:[^:]*+:)+?\s*+-?[0-9]++[.eE]"


def parse_lines(
    dump: DataFrame, table: Table, fields: Iterable[Field] | None = None
) -> DataFrame:
    """Parse the lines that target `table`, extracting its columns (or only `fields`) as strings.

    A line is `well_formed` if its payload is exactly one complete JSON object. All parsed columns
    are null for malformed lines.
    """
    names = [field.name for field in fields or table.fields]
    schema = "array<struct<{}>>".format(
        ", ".join(f"{name}: string" for name in [*names, _END_SENTINEL])
    )
    # Spark parses unquoted fractions as doubles, so quote them to preserve precision.
    payload = when(
        col("payload").rlike(_UNQUOTED_FRACTION_PREFILTER),
        regexp_replace("payload", _UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(col("payload"))
    # Spark ignores trailing content after an object. To detect it, wrap the payload in an array
    # ending in a sentinel. The sentinel is random so a payload can't forge the end of the array.
    sentinel = uuid4().hex
    wrapped = concat(lit("["), payload, lit(f', {{"{_END_SENTINEL}": "{sentinel}"}}]'))
    objects = col("objects")
    well_formed = (
        (size(objects) == 2)
        & get(objects, 0).isNotNull()
        & (get(objects, 1)[_END_SENTINEL] == sentinel)
    )
    # The explode blocks predicate pushdown, which would re-parse the payload for each filter.
    return (
        dump.filter(col("target_table") == table.name)
        .withColumn("objects", from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        .withColumn("line", explode_outer(when(well_formed, F.slice(objects, 1, 1))))
        .select(
            *dump.columns,
            col("line").isNotNull().alias("well_formed"),
            *[f"line.{name}" for name in names],
        )
    )


def to_json_payload(table: Table) -> Column:
    """Serialise a row of `table` as a JSON payload, omitting null columns."""
    return to_json(
        struct(*[format_field(field).alias(field.name) for field in table.fields])
    )
