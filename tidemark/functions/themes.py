"""Theme codes of news records and the economic filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ECONOMIC_PREFIX = "ECON_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def theme_codes(themes: Column | str) -> Column:
    """The non-empty ';'-separated codes of a themes value, compared exactly."""
    return F.filter(F.split(_col(themes), ";"), lambda x: x != F.lit(""))


def is_economic(themes: Column | str, prefix: str = ECONOMIC_PREFIX) -> Column:
    """True when some code starts with ``prefix`` exactly (case and spaces matter).

    NULL or empty themes are never economic, and look-alike codes such as
    ``econ_prices``, ``NONECON_WEATHER`` or ``ECON-TRADE`` do not match.
    """
    # A regular expression keeps the test inside generated code, with no
    # per-record array of codes.
    return F.coalesce(_col(themes).rlike("(^|;)" + prefix), F.lit(False))
