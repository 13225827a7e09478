"""Native column expressions for cleaning and deriving retail data."""

from .calendar import calendar_columns
from .cleansing import (
    clean_currency,
    clean_dates,
    coerce_numeric,
    concat_name,
    page_path,
    python_float_text,
    round_money,
    round_to_int,
    row_hash,
    strip_spaces,
    validate_email,
)

__all__ = [
    "calendar_columns", "clean_currency", "clean_dates", "coerce_numeric", "concat_name",
    "page_path", "python_float_text", "round_money", "round_to_int", "row_hash",
    "strip_spaces", "validate_email",
]
