"""Column cleansing expressions: dates, money, numbers, emails and row fingerprints.

Each function maps a ``Column`` to a ``Column`` built only from Spark's native
expressions, so cleaning runs inside whole-stage code generation on the
executors and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import WIDE_DECIMAL

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


# English month names, full and abbreviated, as accepted in date text.
MONTH_NAMES = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}
MONTH_ABBREVIATIONS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

_D = r"(\d{1,2})"
_Y = r"(\d{4})"
_CLOCK = r"\d{1,2}:\d{1,2}:\d{1,2}"
_BLANKS = r"\p{IsWhite_Space}*"

# Numeric date layouts: a shape and what its groups hold (year, month, day, time). Each shape is read
# by the first list; if that gives no real calendar date, by the second.
FIRST_LAYOUTS = [
    (rf"{_Y}-{_D}-{_D}( {_CLOCK})?", "yMdt"),                                      # yyyy-M-d [H:m:s]
    (rf"{_Y}-{_D}-{_D}(T{_CLOCK})(?:Z|[+-]\d{{2}}:?\d{{2}})?", "yMdt"),            # ISO, offset dropped
    (rf"{_D}/{_D}/{_Y}", "dMy"),                                                   # d/M/yyyy
    (rf"{_D}-{_D}-{_Y}", "dMy"),                                                   # d-M-yyyy
    (rf"{_Y}/{_D}/{_D}", "yMd"),                                                   # yyyy/M/d
    (rf"{_D}/{_D}/{_Y}( {_CLOCK})", "Mdyt"),                                       # M/d/yyyy H:m:s
    (rf"{_D}\.{_D}\.{_Y}", "Mdy"),                                                 # M.d.yyyy
    (r"(\d{4})(\d{2})(\d{2})", "yMd"),                                             # yyyyMMdd
]
SECOND_LAYOUTS = [
    (rf"{_D}/{_D}/{_Y}", "Mdy"),                                                   # M/d/yyyy
    (rf"{_D}/{_D}/{_Y}( {_CLOCK})", "dMyt"),                                       # d/M/yyyy H:m:s
    (rf"{_D}-{_D}-{_Y}", "Mdy"),                                                   # M-d-yyyy
    (rf"{_D}\.{_D}\.{_Y}", "dMy"),                                                 # d.M.yyyy
]


def _numeric_timestamp(text: Column, layouts: list[tuple[str, str]]) -> Column:
    """The timestamp of text in one of the layouts, rewritten as ``y-M-d[ H:m:s]``; else NULL.

    One pattern holds all layouts. Groups of those that do not match are empty.
    """
    groups = "".join(order for _, order in layouts)
    year, month, day, time = ("".join(f"${i}" for i, name in enumerate(groups, 1) if name == field)
                              for field in "yMdt")
    shapes = "|".join(shape for shape, _ in layouts)
    return F.regexp_replace(text, rf"^(?:{_BLANKS}(?:{shapes}){_BLANKS}|[\s\S]*)\z",
                            f"{year}-{month}-{day}{time}").try_cast("timestamp_ntz")


def _named_timestamp(text: Column, shape: str, order: str, months: dict[str, int]) -> Column:
    """The timestamp of text holding an English month name; else NULL."""
    pattern = rf"^{_BLANKS}{shape}{_BLANKS}\z"
    year, name, day = (F.regexp_extract(text, pattern, order.index(field) + 1) for field in "yMd")
    lookup = F.create_map(*[F.lit(x) for pair in months.items() for x in pair])
    month = F.try_element_at(lookup, F.lower(name)).cast("string")
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("timestamp_ntz")


def clean_dates(c: ColumnOrName) -> Column:
    """Parse mixed-format date text into ``timestamp_ntz``; unmatched text gives NULL.

    Surrounding white space is ignored. Layouts are tried in a fixed order and
    the first full match that is a real calendar date wins, so ``03/04/2024``
    is 3 April (day first), ``12/25/2024`` is 25 December (month first as the
    next try), and ``03/04/2024 10:00:00`` is 4 March (the time-of-day layouts
    are month first). ISO text keeps its wall clock and drops any offset.
    English month names are accepted as ``March 5, 2024``, ``Mar 5, 2024``
    and ``5 Mar 2024``.

    The expression is kept small, as Spark compiles it into one method together with
    the other columns, and the JVM only interprets methods that are too large.
    """
    text = _col(c)
    return F.coalesce(
        _numeric_timestamp(text, FIRST_LAYOUTS), _numeric_timestamp(text, SECOND_LAYOUTS),
        _named_timestamp(text, rf"([A-Za-z]+) {_D}, {_Y}", "Mdy", MONTH_NAMES | MONTH_ABBREVIATIONS),
        _named_timestamp(text, rf"{_D} ([A-Za-z]+) {_Y}", "dMy", MONTH_ABBREVIATIONS))


# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
_DECIMAL_WITH_EXPONENT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# Characters removed from money text before it is read as a number.
CURRENCY_NOISE = "$€£, "


def clean_currency(c: ColumnOrName) -> Column:
    """Money text to ``decimal(38,10)``; unreadable or missing amounts become 0.

    Every ``$``, ``€``, ``£``, comma and space is removed; the rest must be a
    decimal number with optional sign, fraction and exponent. Accounting
    negatives such as ``(12.00)``, other currency symbols, ``nan`` and
    ``1_000`` are unreadable. Numeric columns are converted directly.
    """
    stripped = F.translate(_col(c).cast("string"), CURRENCY_NOISE, "")
    value = F.when(stripped.rlike(_DECIMAL_WITH_EXPONENT), stripped.try_cast(WIDE_DECIMAL))
    return F.coalesce(value, F.lit(0).cast(WIDE_DECIMAL))


def coerce_numeric(c: ColumnOrName) -> Column:
    """Text to ``decimal(38,10)``; anything but a plain decimal number becomes 0.

    Surrounding white space is ignored and fractions survive (``12.7``).
    """
    s = strip_spaces(_col(c).cast("string"))
    value = F.when(s.rlike(_DECIMAL), s.try_cast(WIDE_DECIMAL))
    return F.coalesce(value, F.lit(0).cast(WIDE_DECIMAL))


# Well-formed email address, matched against the stripped text.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def validate_email(c: ColumnOrName) -> Column:
    """True when the stripped email matches :data:`EMAIL_PATTERN`; never NULL."""
    return F.coalesce(strip_spaces(c).rlike(EMAIL_PATTERN), F.lit(False))


def _not_nan(c: Column) -> Column:
    """NaN (possible in floating columns) as NULL, like a missing value."""
    return F.when(~F.isnan(c.cast("double")) | c.isNull(), c)


def round_money(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Round to cents, half away from zero, and fail on values that do not fit.

    NaN counts as missing (NULL).
    """
    rounded = F.round(_not_nan(_col(c)), scale)
    limit = F.lit(10 ** (precision - scale))
    return F.when(F.abs(rounded) >= limit, F.raise_error(
        F.concat(F.lit(f"value does not fit decimal({precision},{scale}): "),
                 rounded.cast("string")))
    ).otherwise(rounded.cast(f"decimal({precision},{scale})"))


def round_to_int(c: ColumnOrName) -> Column:
    """Round to a whole number, half to even, and fail on values outside ``int``.

    NaN counts as missing (NULL).
    """
    rounded = F.bround(_not_nan(_col(c)), 0)
    return F.when(F.abs(rounded) > F.lit(2147483647), F.raise_error(
        F.concat(F.lit("value does not fit int: "), rounded.cast("string")))
    ).otherwise(rounded.cast("int"))


def python_float_text(c: ColumnOrName) -> Column:
    """Render a double the way Python prints a float (``3.0``, ``2.5``, ``500.0``).

    Whole numbers below 1e16 print with a trailing ``.0``. Others use the shortest
    decimal text, without an exponent from 0.0001 on.
    """
    x = _col(c).cast("double")
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e16))
    plain = F.regexp_replace(x.cast("string").try_cast("decimal(38,21)").cast("string"), "0+$", "")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .when(whole, F.concat(x.cast("decimal(17,0)").cast("string"), F.lit(".0")))
            .when(F.abs(x).between(1e-4, 1e16), plain)
            .otherwise(x.cast("string")))


def row_hash(*cols: ColumnOrName, separator: str = "") -> Column:
    """Lower-case hex MD5 of the columns' text joined by ``separator``.

    A NULL contributes the text ``None``. With the default empty separator
    ``('ab', 'c')`` and ``('a', 'bc')`` collide, so the hash only flags changed
    content and must never serve as a key.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("None")) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


def concat_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space; NULL parts are empty text."""
    return F.concat_ws("", _col(first), F.lit(" "), _col(last))


def page_path(c: ColumnOrName) -> Column:
    """A visited page without its query string (text up to the first ``?``)."""
    return F.substring_index(_col(c), "?", 1)
