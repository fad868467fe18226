"""Cleaning, normalization and tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.columns import ColumnOrName, as_column

# Case-insensitive placeholders that the source uses for a missing tagline or overview.
PLACEHOLDERS = ("no tagline", "no overview", "no data", "")

_PLACEHOLDER = rf"(?i)^ *+({'|'.join(PLACEHOLDERS)}) *\z"


def is_placeholder(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a placeholder, ignoring case and surrounding spaces (but not tabs)."""
    return as_column(text).rlike(_PLACEHOLDER)


def real_text(text: ColumnOrName) -> Column:
    """Return ``text`` unchanged, or null if it is a placeholder."""
    return F.when(~is_placeholder(text), as_column(text))


def trimmed_or_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces from ``text``, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def title_key(title: ColumnOrName) -> Column:
    """Normalize a title for matching: trim and lowercase it, preserving accents. Returns null for a blank title."""
    return F.lower(trimmed_or_null(title))


def words(text: ColumnOrName) -> Column:
    """Tokenize ``text`` into lowercase words, in any Unicode script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
