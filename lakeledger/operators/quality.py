"""Data-quality checks that report problem rows as a rejects table and never drop rows.

Every check returns rows of ``(table_name, check_name, column_name,
record_key, issue, record)`` where ``record`` is the checked row as JSON.
Missing-value and range checks are one scan with no shuffle. The duplicate
check counts rows per key with a partially aggregated ``groupBy`` and joins
the repeated keys back, so a hot key is pre-reduced on the mappers and the
join can be split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

REJECT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("check_name", StringType()),
    StructField("column_name", StringType()),
    StructField("record_key", StringType()),
    StructField("issue", StringType()),
    StructField("record", StringType()),
])
REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA]


def _record_json(df: DataFrame):
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def _key(df: DataFrame, key: str | None):
    if key and key in df.columns:
        return F.col(key).cast("string")
    return F.lit(None).cast("string")


def check_row_rules(df: DataFrame, table: str, key: str | None,
                    required: list[str], ranges: dict[str, tuple] | None = None) -> DataFrame:
    """Missing required values and out-of-range values, in one pass.

    One reject per row and required column that is NULL (or NaN); an absent
    column counts as NULL. One reject per row whose value lies outside the
    inclusive ``(low, high)`` bounds of ``ranges``; NULL passes. Rows without
    an issue are dropped before any issue is spelled out.
    """
    issues, wrong = [], F.lit(False)
    for column in required:
        value = F.col(column) if column in df.columns else F.lit(None)
        missing = value.isNull()
        if column in df.columns and dict(df.dtypes)[column] in ("double", "float"):
            missing = missing | F.isnan(value)
        wrong = wrong | missing
        issues.append(F.when(missing, F.struct(
            F.lit("missing_values").alias("check_name"), F.lit(column).alias("column_name"),
            F.lit(f"Missing value in required column {column}").alias("issue"))))
    for column, (low, high) in (ranges or {}).items():
        if column not in df.columns:
            continue
        value = F.col(column)
        bad = F.lit(False)
        if low is not None:
            bad = bad | (value < F.lit(low))
        if high is not None:
            bad = bad | (value > F.lit(high))
        bad = F.coalesce(bad, F.lit(False))
        wrong = wrong | bad
        bounds = f"[{'' if low is None else low}, {'' if high is None else high}]"
        issues.append(F.when(bad, F.struct(
            F.lit("value_range").alias("check_name"), F.lit(column).alias("column_name"),
            F.concat(F.lit(f"Value of {column} outside {bounds}: "), value.cast("string"))
            .alias("issue"))))
    if not issues:
        return df.sparkSession.createDataFrame([], REJECT_SCHEMA)
    found = df.where(wrong).select(
        _key(df, key).alias("record_key"), _record_json(df).alias("record"),
        F.explode(F.filter(F.array(*issues), lambda x: x.isNotNull())).alias("i"))
    return found.select(F.lit(table).alias("table_name"), "i.check_name", "i.column_name",
                        "record_key", "i.issue", "record")


def check_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    """Every row whose non-NULL key occurs more than once in the input."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1"))
    rows = df.join(repeated, key, "left_semi")
    return rows.select(
        F.lit(table).alias("table_name"), F.lit("duplicates").alias("check_name"),
        F.lit(key).alias("column_name"), F.col(key).cast("string").alias("record_key"),
        F.concat(F.lit(f"Duplicate {key}: "), F.col(key)).alias("issue"),
        _record_json(df.select(*df.columns)).alias("record"))


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Issue counts per ``(table_name, check_name, column_name)`` with at least one issue."""
    return (rejects.groupBy("table_name", "check_name", "column_name")
            .agg(F.count(F.lit(1)).cast(LongType()).alias("issues")))


def rejected_sample(rejects: DataFrame, k: int = 5) -> DataFrame:
    """The total number of rejects and the first ``k`` issues, as a run log shows them.

    Rejects are taken in ascending ``(table_name, check_name, column_name,
    record_key, record)`` order with NULL keys first; a missing issue reads
    ``Unknown issue``. The top-k runs as a bounded ``takeOrdered`` per
    partition; the total is one aggregated number.
    """
    total = rejects.agg(F.count(F.lit(1))).first()[0]
    order = [F.asc_nulls_first(c) for c in
             ("table_name", "check_name", "column_name", "record_key", "record")]
    first = rejects.orderBy(*order).limit(k)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.lit(total).cast("long").alias("total_rejects"),
        "table_name", "check_name",
        F.coalesce(F.col("issue"), F.lit("Unknown issue")).alias("issue"))
