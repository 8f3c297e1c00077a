"""Numeric text: which raw values count as numbers, and their value.

Spark's own ``try_cast`` accepts text such as ``1d`` or ``0x1p3`` that the
feeds never mean as numbers, so the cast is guarded by a pattern for plain
decimals. After trimming spaces a value is numeric when it is a signed
decimal with an optional exponent, or ``nan``, ``inf`` or ``infinity`` in any
case. ``''``, ``'.'``, ``'n/a'``, ``'1d'``, ``'1_000'``, ``'-'`` and ``'abc'``
are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal with optional exponent, or a signed nan / inf / infinity in any case. A final line break is no part
# of a number, so the patterns end with \z: $ would also match before it.
NUMERIC_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
SPECIAL_PATTERN = r"^[+-]?(?i:nan|inf|infinity)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c: Column | str) -> Column:
    """True when the trimmed text is a number; false for NULL."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMERIC_PATTERN), F.lit(False))


def numeric_value(c: Column | str) -> Column:
    """The double value of numeric text (NaN and infinities included), else NULL."""
    t = F.trim(_col(c))
    lowered = F.lower(t)
    special = (
        F.when(lowered.rlike(r"^[+-]?nan\z"), F.lit(float("nan")))
        .when(lowered.rlike(r"^-inf(inity)?\z"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(~is_numeric_text(t), F.lit(None).cast("double"))
        .when(t.rlike(SPECIAL_PATTERN), special)
        .otherwise(t.try_cast("double"))
    )


def usable_number(c: Column | str) -> Column:
    """The value of numeric text unless it is NaN: the lenient reading of a value."""
    v = numeric_value(c)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
