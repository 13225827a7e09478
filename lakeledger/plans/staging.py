"""Staging: clean the five raw deliveries, conform them to the staging schemas, check them.

Each dataset is described once by a :class:`DatasetSpec` (cleaners, required
columns, duplicate key, range rules); one generic function applies a spec.
Checks report problems into a rejects table and never drop rows: the staging
table holds exactly one row per raw row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions import (
    clean_currency,
    clean_dates,
    coerce_numeric,
    round_money,
    round_to_int,
    validate_email,
)
from ..operators.quality import check_duplicates, check_row_rules
from ..schemas import STAGING_SCHEMAS, WIDE_DECIMAL

@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is cleaned and checked on its way to staging.

    ``cleaners`` maps an output column to its source column and the cleaners applied to it in turn.
    """

    name: str
    key: str
    cleaners: dict[str, tuple]
    required: list[str]
    duplicate_key: str | None = None
    ranges: dict[str, tuple] = field(default_factory=dict)


def round_number_to_cents(c: Column) -> Column:
    """A number (not text) rounded to cents, half away from zero; NULL stays NULL."""
    return round_money(F.when(~F.isnan(c.cast("double")), c).cast(WIDE_DECIMAL))


SPECS: dict[str, DatasetSpec] = {
    "customers": DatasetSpec(
        "customers", "customer_id",
        {"registration_date": ("registration_date", clean_dates),
         "email_valid": ("email", validate_email)},
        required=["customer_id", "email"], duplicate_key="customer_id"),
    "products": DatasetSpec(
        "products", "product_id",
        {"price": ("price", clean_currency, round_money), "cost": ("cost", round_number_to_cents)},
        required=["product_id", "product_name"], duplicate_key="product_id"),
    "orders": DatasetSpec(
        "orders", "order_id",
        {"order_date": ("order_date", clean_dates),
         "unit_price": ("unit_price", clean_currency, round_money),
         "total_amount": ("total_amount", clean_currency, round_money),
         "quantity": ("quantity", round_to_int)},
        required=["order_id", "customer_id"], duplicate_key="order_id",
        ranges={"total_amount": (0, None)}),
    "events": DatasetSpec(
        "events", "event_id",
        {"event_date": ("event_date", clean_dates),
         "duration_seconds": ("duration_seconds", coerce_numeric, round_to_int)},
        required=["event_id", "user_id"]),
    "payments": DatasetSpec(
        "payments", "payment_id",
        {"payment_date": ("payment_date", clean_dates), "amount": ("amount", clean_currency, round_money)},
        required=["payment_id", "order_id"], ranges={"amount": (0, None)}),
}


def apply_cleaners(df: DataFrame, cleaners: dict[str, tuple]) -> DataFrame:
    """Apply to each column whose source exists its cleaners, one projection after the other.

    A delivery lacking a column (say ``unit_price``) is not an error: its
    cleaners are skipped and the other columns are still cleaned. Rounding refers
    to its input several times; as a column of the projection before, that
    input is worked out once per row.
    """
    steps = {target: (F.col(source), *fns) for target, (source, *fns) in cleaners.items()
             if source in df.columns}
    while steps:
        df = df.withColumns({target: fn(value) for target, (value, fn, *_) in steps.items()})
        steps = {target: (F.col(target), *later) for target, (_, _, *later) in steps.items() if later}
    return df


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, in order, cast to their declared types.

    An absent column becomes a typed NULL column. Casting is ANSI, so a value
    that does not fit its type fails the job instead of being truncated.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def stage_frame(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Clean and conform one raw delivery frame to its staging schema."""
    return conform_schema(apply_cleaners(raw, spec.cleaners), STAGING_SCHEMAS[spec.name])


def check_frame(staged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """All quality rejects of one staged frame."""
    rejects = check_row_rules(staged, spec.name, spec.key, spec.required, spec.ranges)
    if spec.duplicate_key:
        rejects = rejects.unionByName(check_duplicates(staged, spec.name, spec.duplicate_key))
    return rejects


LOAD_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
    StructField("status", StringType()),
])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                empty_probe: DataFrame | None = None, skip_empty: bool = True
                ) -> tuple[int, str]:
    """Write a table unless the input is empty; returns ``(rows written, status)``.

    ``mode`` is ``overwrite`` (replace), ``append`` or ``error`` (fail if the
    table exists). An empty input is skipped and leaves the old table in
    place; ``empty_probe`` is a cheaper frame with the same emptiness (such
    as the raw input of a row-preserving transformation). With
    ``skip_empty=False`` an empty input is written as an empty table. The row
    count is observed during the write, not by a second scan.
    """
    if skip_empty and (empty_probe if empty_probe is not None else df).isEmpty():
        return 0, "skipped"
    observation = Observation()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(observation.get["rows"]), "written"
