"""Expressions for string comparison, length and search."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    encode,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    rtrim,
    shiftright,
    trim,
)


def folded(text: Column | str) -> Column:
    """Normalise a name for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def is_one_of(text: Column | str, *names: str) -> Column:
    """Check whether the text equals one of `names`, ignoring case and trailing spaces."""
    return folded(text).isin([name.rstrip(" ").lower() for name in names])


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalise_search_term(term: Column | str) -> Column:
    """Lowercase and trim a search term for counting. Return null if it is blank."""
    return non_empty(lower(trim(term)))


def utf16_width(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16LE")), 1)


def trigrams(text: Column | str) -> Column:
    """Extract the distinct trigrams (three consecutive code points) from the full text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def matches_like_pattern(text: Column | str, pattern: str) -> Column:
    """Match the full text against a LIKE pattern (% and _), ignoring case, in linear time."""
    prefix, *rest = (
        re.escape(segment).replace("_", ".") for segment in pattern.lower().split("%")
    )
    middle = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    suffix = f".*{rest[-1]}" if rest else ""
    return lower(text).rlike(rf"(?s)\A{prefix}{middle}{suffix}\z")


def term_regex_sql(term: str) -> str:
    """Build SQL that converts a search term to a regex matching it anywhere in a string.

    In a term, % matches any string, _ matches one code point and everything else is literal.
    Atomic groups match each %-separated segment at its first occurrence, which never misses a
    match. Unlike LIKE this never backtracks, so a term with many wildcards cannot stall a task.
    """
    escaped = rf"regexp_replace({term}, r'([\\.\[\]{{}}()*+?^$|])', r'\\$1')"
    segments = f"regexp_replace(replace({escaped}, '_', '.'), '%+', ')(?>.*?')"
    return f"concat('(?s)^(?>.*?', {segments}, ')')"


def term_matches_sql(text: str, term: str) -> str:
    """Build SQL to check if `text` contains `term` (both SQL expressions); null for a null term."""
    return f"""
        CASE WHEN contains({term}, '%') OR contains({term}, '_')
             THEN {text} RLIKE {term_regex_sql(term)}
             ELSE contains({text}, {term}) END
    """


def title_matches_sql(title: str, term: str) -> str:
    """Build a case-insensitive version of the `term_matches_sql` predicate."""
    return term_matches_sql(f"lower({title})", f"lower({term})")
