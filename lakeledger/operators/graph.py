"""Connected components: of a graph given as edges, or of entities that share values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def edge_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex for every vertex of ``edges(src, dst)``: (vertex, component).

    Alternates two star operations until nothing changes: every vertex first links its
    larger neighbours, then its smaller ones, to the smallest vertex it knows. The number of
    rounds grows with the logarithm of the graph's diameter, and the edge table never grows.
    Minima are aggregated before they are shuffled, so a vertex with very many neighbours
    needs no task of its own. Each round is checkpointed, which cuts the lineage. Edges with
    a null end are ignored; an edge from a vertex to itself makes it its own component.
    """
    checkpoint_root(edges.sparkSession)
    named = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(
        "a is not null and b is not null")
    loops = named.where("a = b").select(F.col("a").alias("vertex")).distinct()
    links = (named.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = (both.join(nearest, "a").where("b > a and b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), "m")
                 .unionAll(lowest.select("a", "m")).distinct()
                 .withColumnRenamed("m", "b").checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = found.select(F.col("component").alias("vertex")).distinct()
    alone = loops.unionAll(roots).distinct().join(found, "vertex", "left_anti")
    return found.unionAll(alone.select("vertex", F.col("vertex").alias("component")))


def connected_components(entities: DataFrame, links: DataFrame, entity: str,
                         value: str) -> DataFrame:
    """Label each entity with the smallest entity id of its component: (entity, component).

    ``entities`` has one row per entity; ``links`` has ``(entity, value)`` rows. Entities that
    share a value are linked to the smallest of them, never pairwise, so a value shared by a
    third of all entities adds no more edges than it has rows.
    """
    first = (links.where(F.col(value).isNotNull()).groupBy(value)
             .agg(F.min(entity).alias("dst")))
    edges = links.join(first, value).select(F.col(entity).alias("src"), "dst")
    found = edge_components(edges).withColumnRenamed("vertex", entity)
    return entities.select(entity).join(found, entity, "left").select(
        entity, F.coalesce("component", entity).alias("component"))
