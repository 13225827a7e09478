"""Choose how often each document enters a training mix so that sources meet target sizes.

Sizes are words. Each source has a weight; targets split the size of the whole collection by
weight, capped at a multiple of the source's own size. A source's documents are all copied
equally often on average: every document gets the whole part, and the fractional part
becomes a probability that dependent rounding turns into 0 or 1. Two documents at a time
exchange expected words until one of them is decided, so the sum never changes. The
documents of a source are paired in small bundles, the undecided rest of each bundle moves up a
tree of bundles, and the last one of each source goes to the nearer side. Everything is a DataFrame
expression; random choices are hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Documents paired within one bundle, on average.
BUNDLE = 100

_WORDS = r"[^\x20\x09-\x0D]+"

#: Folds a bundle's items (key, s = words per copy, p = probability) in order. The state is the
#: undecided item and the keys already chosen. ``up`` and ``down`` are how far the undecided
#: item's probability can move before it or the next item reaches 0 or 1.
_ROUNDING = """aggregate(items,
    named_struct('key', 0L, 's', 0D, 'p', 0D, 'chosen', cast(array() as array<bigint>)),
    (a, x) -> case
      when a.p <= 1e-9 then
        named_struct('key', x.key, 's', x.s, 'p', x.p, 'chosen', a.chosen)
      when a.p >= 1 - 1e-9 then
        named_struct('key', x.key, 's', x.s, 'p', x.p, 'chosen', array_append(a.chosen, a.key))
      else transform(
        array(named_struct(
          'up', least(1 - a.p, x.p * x.s / a.s), 'down', least(a.p, (1 - x.p) * x.s / a.s),
          'draw', pmod(xxhash64(a.key, x.key), 1048576) / 1048576D)),
        m -> case
          when m.draw * (m.up + m.down) < m.down then
            if(1 - a.p <= x.p * x.s / a.s,
               named_struct('key', x.key, 's', x.s, 'p', x.p - (1 - a.p) * a.s / x.s,
                            'chosen', array_append(a.chosen, a.key)),
               named_struct('key', a.key, 's', a.s, 'p', a.p + m.up, 'chosen', a.chosen))
          else
            if(a.p <= (1 - x.p) * x.s / a.s,
               named_struct('key', x.key, 's', x.s, 'p', x.p + a.p * a.s / x.s,
                            'chosen', a.chosen),
               named_struct('key', a.key, 's', a.s, 'p', a.p - m.down,
                            'chosen', array_append(a.chosen, x.key)))
        end)[0]
    end)"""


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MAX_COPIES) -> DataFrame:
    """Target words per source, from ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn. Shares of the total
    follow the weights; a share above ``most`` times the source's size is cut to that, and the
    others take the excess by weight until none is above. That fixes one level: each target is
    ``level * weight`` or the cap, whichever is less.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    fill = every.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = (fill.rowsBetween(Window.unboundedPreceding, -1),
                     fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("place", F.row_number().over(fill))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"),
                                              F.struct("place", "level"))).over(every)["level"])
            .select("source", "source_size", F.least(
                "cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                  most: int = MAX_COPIES) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``taken`` is ``copies * size``. Documents with equal id, source and size are
    indistinguishable here: they are rounded as one item, and as many of them as it says get
    the extra copy. A null or blank text has size 0 and takes nothing.
    """
    checkpoint_root(documents.sparkSession)
    sized = documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long").alias("size"))
    alike = sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("m")).checkpoint()
    targets = source_targets(alike.groupBy("source").agg(
        F.sum(F.col("size") * F.col("m")).alias("source_size"), F.count("*").alias("items")
    ).checkpoint().select("source", "source_size"), weights, most)
    items = alike.groupBy("source").agg(F.count("*").alias("items"))
    plan = (targets.join(items.withColumnRenamed("source", "s"),
                         _same(F.col("source"), F.col("s"))).drop("s")
            .withColumn("rate", F.when(F.col("source_size") > 0,
                                       F.col("target") / F.col("source_size")).otherwise(0.0))
            .withColumnRenamed("source", "s").checkpoint())
    expected = F.col("m") * (F.col("rate") - F.floor("rate"))
    drawn = (alike.join(plan, _same(F.col("source"), F.col("s"))).drop("s")
             .withColumn("key", F.xxhash64("doc_id", "source", "size"))
             .withColumn("sure", F.floor(expected + 1e-9))
             .withColumn("p", F.greatest(expected - F.col("sure"), F.lit(0.0))))

    rest = drawn.where("size > 0 and p > 1e-9").select(
        "source", F.expr(f"pmod(key, cast(ceil(items / {BUNDLE}) as bigint))").alias("bundle"),
        F.struct("key", F.col("size").cast("double").alias("s"), "p").alias("item"))
    bundles = plan.agg(F.max(F.ceil(F.col("items") / BUNDLE))).first()[0] or 1
    chosen = None
    while True:
        done = (rest.groupBy("source", "bundle")
                .agg(F.sort_array(F.collect_list("item")).alias("items"))
                .select("source", "bundle", F.expr(_ROUNDING).alias("out")).checkpoint())
        won = done.select(F.explode("out.chosen").alias("key"))
        chosen = won if chosen is None else chosen.unionAll(won)
        if bundles <= 1:
            break
        bundles = -(-bundles // BUNDLE)
        rest = done.select("source", F.expr(f"bundle div {BUNDLE}").alias("bundle"),
                           F.expr("struct(out.key, out.s, out.p)").alias("item"))
    last = done.where("out.p >= 0.5").select("out.key")
    extra = chosen.unionAll(last).distinct().withColumn("won", F.lit(1))
    return (drawn.join(extra, "key", "left")
            .withColumn("more", F.col("sure") + F.coalesce("won", F.lit(0)))
            .withColumn("copy", F.explode(F.expr("sequence(1L, m)")))
            .withColumn("copies", (F.floor("rate") + (F.col("copy") <= F.col("more")).cast("int"))
                        .cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
