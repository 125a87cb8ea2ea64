"""Antiretroviral-therapy (ART) outcome codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The outcome codes of the ART outcome dimension and their labels, in their
# customary order. Codes are case-sensitive: note the lower-case "u" in "uL".
ART_OUTCOMES = (
    ("S", "Stopped"),
    ("D", "Dead"),
    ("L", "Loss To Follow Up"),
    ("NV", "No Visit"),
    ("T", "Transferred Out"),
    ("V", "Active"),
    ("NP", "New Patient"),
    ("uL", "Undocumented Loss"),
)


def decode_codes(c: Column | str, labels=ART_OUTCOMES) -> Column:
    """Map a code to its label by exact, case-sensitive equality.

    There is no fallback: unknown codes and NULL give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in labels:
        expr = (F.when(col == code, label) if expr is None
                else expr.when(col == code, label))
    return expr
