"""Fill fact keys that stayed NULL because a dimension row landed later than the fact.

A day-by-day load looks a fact's keys up on the day it is delivered. A customer who is delivered a
day later is therefore missing from the fact. The repair looks only NULL keys up again, in the
finished dimensions, and writes only the partitions in which it finds any. One commit publishes
them, so the earlier facts stay readable if it fails, and a second repair has nothing to write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.latest import latest_per_key
from ..schemas import DELIVERY_ORDER, DIMENSIONS, FACTS, WAREHOUSE_KEYS
from .incremental import PART, part_folders, tagged_partitions
from .lakehouse import Lakehouse
from .star import shape

#: Per fact: the staged dataset, and per lookup the dimension and the staged business key.
LOOKUPS = {
    "fact_orders": ("orders", {
        "customer": ("dim_customer", F.col, "customer_id"),
        "product": ("dim_product", F.col, "product_id"),
        "payment": ("dim_payment", F.col, "payment_id"),
        "date": ("dim_date", F.to_date, "order_date")}),
    "fact_events": ("events", {
        "customer": ("dim_customer", F.col, "user_id"),
        "date": ("dim_date", F.to_date, "event_date")}),
}


def found_keys(fact: DataFrame, fact_name: str, staged: DataFrame,
               dimensions: dict[str, DataFrame]) -> DataFrame:
    """Keys that NULL lookups of ``fact`` find now: (business key, partition, ``new_*`` keys)."""
    lookups = LOOKUPS[fact_name][1]
    key = WAREHOUSE_KEYS[fact_name][1]
    keys = {WAREHOUSE_KEYS[dim][0]: lookup for lookup, (dim, _, _) in lookups.items()}
    missing = fact.where(reduce(lambda a, b: a | b, [F.col(sk).isNull() for sk in keys])).select(
        key, PART, *[F.col(sk).isNull().alias(f"no_{lookup}") for sk, lookup in keys.items()])
    # Reduced to the facts in question before the latest delivery is sought.
    business = [value(column).alias(f"of_{lookup}") for lookup, (_, value, column) in lookups.items()]
    rows = missing.join(latest_per_key(
        staged.join(missing.select(key), key, "left_semi").select(key, *business, *DELIVERY_ORDER),
        key), key)
    for lookup, (dim, _, _) in lookups.items():
        sk, dim_key = WAREHOUSE_KEYS[dim]
        known = dimensions[dim].select(F.col(dim_key).alias("known"), F.col(sk).alias(f"new_{lookup}"))
        asked = F.when(F.col(f"no_{lookup}"), F.col(f"of_{lookup}"))
        rows = rows.withColumn("asked", asked).join(
            known, F.col("asked") == F.col("known"), "left").drop("asked", "known")
    new = [f"new_{lookup}" for lookup in lookups]
    return rows.where(F.coalesce(*new).isNotNull()).select(key, PART, *new)


def repair_late_lookups(lake: Lakehouse, staged: dict[str, DataFrame]) -> DataFrame:
    """Look NULL fact keys up again; NULL keys before and after, per fact and lookup.

    ``staged`` holds the staged orders and events of every delivery applied so far. A fact's
    business keys are those of its latest delivery. Keys that are set stay as they are.
    """
    current = lake.current_paths()
    dimensions = {name: lake.read_table(name, current[name]) for name in DIMENSIONS}
    snapshot, paths, changed, report = lake.new_snapshot(), dict(current), False, []
    for name in FACTS:
        dataset, lookups = LOOKUPS[name]
        key = WAREHOUSE_KEYS[name][1]
        fact = tagged_partitions(lake, name, current[name])
        target = f"{snapshot}/found/{name}"
        found_keys(fact, name, staged[dataset], dimensions).write.parquet(target)
        found = lake.spark.read.parquet(target)
        touched = sorted(r[0] for r in found.select(F.col(PART).cast("string")).distinct().collect())
        sks = {lookup: WAREHOUSE_KEYS[dim][0] for lookup, (dim, _, _) in lookups.items()}
        before = fact.agg(*[F.count_if(F.col(sk).isNull()).alias(x) for x, sk in sks.items()]).first()
        repaired = found.agg(*[F.count(f"new_{x}").alias(x) for x in sks]).first()
        report += [(name, x, before[x], repaired[x], before[x] - repaired[x]) for x in sks]
        if not touched:
            continue
        changed = True
        filled = (fact.where(F.col(PART).isin(touched)).join(found.drop(PART), key, "left")
                  .withColumns({sk: F.coalesce(sk, f"new_{x}") for x, sk in sks.items()}))
        (shape(filled, name, PART).hint("rebalance", PART)
         .write.partitionBy(PART).parquet(f"{snapshot}/{name}"))
        paths[name] = sorted(
            [folder for label, folder in part_folders(current[name]).items() if label not in touched]
            + [f"{snapshot}/{name}/{PART}={label}" for label in touched])
    if changed:
        lake.verify_keys({name: paths[name] for name in FACTS})
        lake.commit([(name, folder, None, "repair", None, None, None)
                     for name, folders in paths.items() for folder in folders])
    return lake.spark.createDataFrame(
        report, "fact_table string, lookup string, null_before long, repaired long, null_after long")
