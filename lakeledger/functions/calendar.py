"""Calendar attributes of a date column, as stored in the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Year, quarter, month, ISO week, weekday (Sunday 0) and English names.

    Month and day names are padded on the right to nine characters
    (``'May      '``, ``'Monday   '``); weekends are Saturday and Sunday and
    no day is a holiday.
    """
    d = _col(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.rpad(F.date_format(d, "MMMM"), 9, " "),
        "week": F.weekofyear(d),
        "day_of_week": F.dayofweek(d) - 1,
        "day_name": F.rpad(F.date_format(d, "EEEE"), 9, " "),
        "is_weekend": F.dayofweek(d).isin(1, 7),
        "is_holiday": F.lit(False),
    }
