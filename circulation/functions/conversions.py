"""Strict string parsers. Each returns null if the input is not in an accepted format.

Spark's casts are much more lenient, accepting time zones, exponents and trailing words, so a
regex validates the format and the cast only checks that the date or time exists.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, substring_index, trim, unhex, when

from circulation.schema import DATE, DIGEST, ID, MONEY, SMALL_MONEY, TEXT, TIME, Field

_YEAR = "(?!0000)[0-9]{4}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def to_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits."""
    return _null_unless_matches(trim(text), "[0-9]{1,18}").try_cast(ID)


def to_digest(text: Column) -> Column:
    """Parse pairs of case-insensitive hex digits into binary."""
    return unhex(_null_unless_matches(text, "(?:[0-9a-fA-F]{2})++"))


def to_date(text: Column) -> Column:
    """Parse `yyyy-m-d`, or a year alone as 1 January. All spaces are ignored."""
    without_spaces = replace(text, lit(" "))
    return _null_unless_matches(
        without_spaces, _YEAR + "(?:-[0-9]{1,2}-[0-9]{1,2})?"
    ).try_cast(DATE)


def to_time(text: Column) -> Column:
    """Parse a timestamp: `yyyy-mm-dd`, optionally followed by `hh:mm` or `hh:mm:ss`."""
    pattern = _YEAR + "-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
    return _null_unless_matches(trim(text), pattern).try_cast(TIME)


def to_money(text: Column) -> Column:
    """Parse up to 14 digits, with an optional minus sign and fraction, to four decimal places."""
    return _null_unless_matches(trim(text), r"-?[0-9]{1,14}(?:\.[0-9]+)?").try_cast(
        MONEY
    )


# SMALL_MONEY is also parsed as the wider type, so an out-of-range amount is reported as a range
# violation rather than a parse failure.
_CONVERSIONS = {
    ID: to_id,
    DIGEST: to_digest,
    DATE: to_date,
    TIME: to_time,
    MONEY: to_money,
    SMALL_MONEY: to_money,
}


def parse_field(field: Field) -> Column:
    """Parse the string column for `field` according to the field's type."""
    text = col(field.name)
    return text if field.type == TEXT else _CONVERSIONS[field.type](text)


def format_field(field: Field) -> Column:
    """The column in a form that `from_text` accepts. Those forms have no fraction of a second."""
    if field.type == DIGEST:
        return F.hex(field.name)
    text = col(field.name).cast(TEXT)
    return substring_index(text, ".", 1) if field.type == TIME else text
