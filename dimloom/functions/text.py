"""Text normalization for partner, agency and record-system names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no name" once folded by ``fold_name``.
MISSING_NAMES = ("", "NULL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_name(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces, then upper-case; NULL stays NULL.

    This merges the spellings a case-insensitive, trailing-space-insensitive
    database collation treats as equal. Leading spaces and other whitespace
    (tabs, non-breaking spaces) are kept. Spark's ``rtrim`` without a trim
    string removes only U+0020.
    """
    return F.upper(F.rtrim(_col(c)))


def is_missing_name(c: Column | str) -> Column:
    """True for NULL and for values that fold to '' or 'NULL'.

    Written so that NULL yields true rather than NULL, which lets callers
    negate it safely.
    """
    folded = fold_name(c)
    return folded.isNull() | folded.isin(*MISSING_NAMES)


def strip_spaces(c: Column | str, also: str = "") -> Column:
    """Remove every U+0020 space (and each character in ``also``)."""
    chars = " " + also
    return F.translate(_col(c), chars, "")
