"""Column-level helpers: pure Spark expressions, safe inside whole-stage codegen."""

from tidemark.functions.dates import epoch_millis, iso_date, utc_date, utc_stamp_text, week_label
from tidemark.functions.numeric import is_numeric_text, numeric_value, usable_number
from tidemark.functions.themes import is_economic, theme_codes

__all__ = [
    "epoch_millis", "iso_date", "utc_date", "utc_stamp_text", "week_label",
    "is_numeric_text", "numeric_value", "usable_number",
    "is_economic", "theme_codes",
]
