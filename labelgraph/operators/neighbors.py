"""Neighbourhoods and degrees.

The undirected neighbourhood N(v) is a multiset: every edge copy u->w puts w
in N(u) and u in N(w), so a reciprocal pair counts twice and a self-loop lists
the vertex twice. We hold it aggregated, as ``adjacency(id, nbr, mult)``: one
row per distinct neighbour with its multiplicity. Aggregating before anything
is shuffled keeps hub vertices from flooding a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.graph import endpoint_ids

DIRECTIONS = ("either", "out", "in")


def neighbour_entries(edges: DataFrame, direction: str = "either") -> DataFrame:
    """One ``(id, nbr)`` row per neighbour entry, before aggregation."""
    out_rows = edges.select(F.col("src").alias("id"), F.col("dst").alias("nbr"))
    in_rows = edges.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
    if direction == "out":
        return out_rows
    if direction == "in":
        return in_rows
    if direction == "either":
        return out_rows.unionAll(in_rows)
    raise ValueError(f"direction must be one of {DIRECTIONS}, got {direction!r}")


def adjacency(edges: DataFrame, direction: str = "either") -> DataFrame:
    """``(id, nbr, mult)``: distinct neighbours with multiplicities."""
    return (neighbour_entries(edges, direction)
            .groupBy("id", "nbr")
            .agg(F.count(F.lit(1)).alias("mult")))


def weighted_adjacency(pairs: DataFrame) -> DataFrame:
    """``(id, nbr, mult, w)``: undirected neighbours with summed edge weights.

    ``pairs`` holds ``(src, dst, copies, weight)``, the weight being that of
    one copy. Both endpoints see the same weight, and a self-loop adds its
    weight twice.
    """
    total = (F.col("copies") * F.col("weight")).alias("w")
    out_rows = pairs.select(F.col("src").alias("id"), F.col("dst").alias("nbr"), "copies", total)
    in_rows = pairs.select(F.col("dst").alias("id"), F.col("src").alias("nbr"), "copies", total)
    return (out_rows.unionAll(in_rows)
            .groupBy("id", "nbr")
            .agg(F.sum("copies").alias("mult"), F.sum("w").alias("w")))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for every vertex, repeats counted.

    A self-loop adds one to each of in- and out-degree, so two to degree.
    """
    rows = edges.select(
        F.explode(F.array(
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("e")).select("e.*")
    agg = rows.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("o").cast("bigint").alias("out_degree"))
    return agg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def neighbor_ids(edges: DataFrame, direction: str = "either",
                 vertices: DataFrame | None = None) -> DataFrame:
    """``(id, neighbors array<bigint>)``: every vertex's sorted neighbour list.

    Repeats stay in the list. The list is assembled from the aggregated
    adjacency, so a hub's group carries one entry per distinct neighbour before
    the repeats are expanded. Vertices without a neighbour in ``direction``
    get an empty list.
    """
    grouped = (adjacency(edges, direction)
               .groupBy("id")
               .agg(F.sort_array(F.collect_list(F.struct("nbr", "mult"))).alias("_pairs")))
    lists = grouped.select(
        "id",
        F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["nbr"], p["mult"].cast("int"))))
        .alias("neighbors"))
    ids = vertices.select("id") if vertices is not None else endpoint_ids(edges)
    return (ids.join(lists, "id", "left")
            .select("id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")))
