"""Text normalisation.

Manually entered text is compared at three levels: :func:`tidy` ignores spacing, :func:`label`
also ignores case, and :func:`folded` also ignores accents. All three treat null as "".
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnotnull,
    left,
    length,
    lit,
    lower,
    reflect,
    regexp_replace,
    trim,
    try_element_at,
    upper,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def _collapse_spaces(text: Column) -> Column:
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def tidy(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return _collapse_spaces(empty_if_null(text))


def label(text: ColumnOrName) -> Column:
    """Normalise whitespace and convert to uppercase, preserving accents."""
    return upper(tidy(text))


def strip_accents(text: ColumnOrName) -> Column:
    """Decompose text to NFKD and drop the combining marks.

    Spark has no normalisation function, but it ships ICU for its collations. Spark treats
    ``reflect`` as non-deterministic, so project the result into a column before joining on it.
    """
    normalizer = lit("com.ibm.icu.text.Normalizer")
    method = lit("decompose")
    decomposed = reflect(normalizer, method, empty_if_null(text), lit(True))
    return regexp_replace(decomposed, r"\p{M}+", "")


def folded(text: ColumnOrName) -> Column:
    """Normalise whitespace, convert to uppercase and strip accents, preserving punctuation."""
    return trim(strip_accents(label(text)))


def alphanumeric(text: ColumnOrName) -> Column:
    """Reduce text to uppercase ASCII letters, digits and single spaces. Nulls are preserved."""
    cleaned = regexp_replace(strip_accents(text), r"(?U)[^A-Za-z0-9\s]+", "")
    return when(isnotnull(text), upper(_collapse_spaces(cleaned)))


def drop_float_suffix(text: ColumnOrName) -> Column:
    """Remove a single trailing ".0", which spreadsheets add to codes stored as numbers."""
    value = empty_if_null(text)
    return when(value.endswith(".0"), left(value, length(value) - 2)).otherwise(value)


def replace_aliases(text: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``aliases``, leaving others unchanged."""
    alias_map = create_map(*[lit(name) for pair in aliases.items() for name in pair])
    return coalesce(try_element_at(alias_map, text), text)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring case and word boundaries."""
    lowered = lower(empty_if_null(text))
    return reduce(
        or_, (lowered.contains(substr.lower()) for substr in substrings), lit(False)
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only Unicode whitespace. Nulls are preserved."""
    return as_column(text).rlike(r"(?U)\A\s*+\z")


def normalize_category(
    text: ColumnOrName, allowed: Iterable[str], default: str
) -> Column:
    """Normalise text with :func:`label`, falling back to ``default`` if not in ``allowed``."""
    value = label(text)
    return when(value.isin(*allowed), value).otherwise(default)
