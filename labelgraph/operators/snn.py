"""Shared-nearest-neighbour weights and graph simplification.

The weight of edge u->w is the size of the multiset intersection of N(u) and
N(w): sum over x of min(mult_u(x), mult_w(x)). All edges between two vertices,
in either direction, share one weight, so it is computed once per pair.

A neighbour x shared by u and w makes a triangle, and a triangle adds to the
weights of all three of its pairs. We therefore list each triangle once, from
its vertex with the fewest neighbour entries: that vertex links any two of its
neighbours that come later in this order, and the link counts if the two are a
pair themselves. With E edges, no vertex has more than sqrt(2E) later
neighbours, so a hub is hardly expanded at all. Only self-loops make a vertex
its own neighbour; what they add is known from the pair and its endpoints.

A vertex with d later neighbours yields up to d * d rows. Its neighbours are
therefore cut into ``ceil(d * d / target)`` parts, each of which meets the d
pairs in a task of its own, so no part yields more than the larger of
``target`` and sqrt(2E) rows, up to the chance of the hash that cuts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgraph.graph import Graph, endpoint_ids
from labelgraph.operators.copies import often_repeated, repeat_copies
from labelgraph.operators.neighbors import degrees
from labelgraph.operators.skew import lookup_join
from labelgraph.session import materialize, new_scratch_folder

#: Rows that one part of a vertex's neighbours may yield.
EXPANSION_TARGET = 1 << 20


def expansion_parts(adj: DataFrame, oriented: DataFrame, target: int = EXPANSION_TARGET) -> DataFrame:
    """``(small, parts)``: into how many parts a vertex's neighbours are cut, where it is more than one."""
    neighbours = adj.groupBy(F.col("id").alias("small")).agg(F.count(F.lit(1)).alias("d"))
    partners = oriented.groupBy("small").agg(F.count(F.lit(1)).alias("p"))
    wanted = F.ceil(F.col("d").cast("double") * F.col("p") / F.lit(float(target)))
    return (neighbours.join(partners, "small").select("small", F.least("d", wanted).cast("int").alias("parts"))
            .where("parts > 1"))


def expand_neighbours(adj: DataFrame, oriented: DataFrame, hot: DataFrame | None = None,
                      target: int = EXPANSION_TARGET) -> DataFrame:
    """Each row of ``oriented(small, ...)`` with every neighbour ``x`` of ``small`` and its ``m_small``."""
    parts = materialize(expansion_parts(adj, oriented, target),
                        new_scratch_folder(adj.sparkSession, "expansion-parts"))
    number = F.coalesce("parts", F.lit(1))
    neighbour_rows = adj.select(F.col("id").alias("small"), F.col("nbr").alias("x"), F.col("mult").alias("m_small"))
    cut_rows = (lookup_join(neighbour_rows, "small", parts, "small", hot, "left")
                .withColumn("part", F.pmod(F.xxhash64("x"), number).cast("int")).drop("parts"))
    pair_rows = (lookup_join(oriented, "small", parts, "small", hot, "left")
                 .withColumn("part", F.explode(F.sequence(F.lit(0), number - 1))).drop("parts"))
    return cut_rows.join(pair_rows, ["small", "part"])


def neighbour_pairs(edges: DataFrame, hot: DataFrame | None = None,
                    degree_table: DataFrame | None = None) -> DataFrame:
    """``(lo, hi, up, down, own, lo_first, through)``: each pair of endpoints once.

    ``up`` and ``down`` count its edges from ``lo`` to ``hi`` and back. ``own``
    is what self-loops add to its weight. ``lo_first`` says which endpoint has
    fewer neighbour entries, and ``through`` whether both have in- and out-edges.
    """
    up = F.coalesce(F.col("src") <= F.col("dst"), F.lit(True))
    pairs = (edges.select(F.when(up, F.col("src")).otherwise(F.col("dst")).alias("lo"),
                          F.when(up, F.col("dst")).otherwise(F.col("src")).alias("hi"), up.cast("bigint").alias("up"))
             .groupBy("lo", "hi").agg(F.sum("up").alias("up"), (F.count("*") - F.sum("up")).alias("down")))
    loops = edges.where("src = dst").groupBy(F.col("src").alias("id")).agg((2 * F.count("*")).alias("loops"))
    ends = (degree_table if degree_table is not None else degrees(edges)).join(loops, "id", "left").select(
        "id", F.struct("degree", F.coalesce("loops", F.lit(0)).alias("loops"), passes_through().alias("through")).alias("end"))
    for end in ("lo", "hi"):
        pairs = lookup_join(pairs, end, ends.withColumnRenamed("end", f"{end}_end"), "id", hot, "left")
    mult = F.col("up") + F.col("down")
    own = F.when(F.col("lo") == F.col("hi"), F.col("lo_end.degree")).when(
        F.col("lo") < F.col("hi"), F.least(mult, "lo_end.loops") + F.least(mult, "hi_end.loops"))
    return pairs.select("lo", "hi", "up", "down", F.coalesce(own, F.lit(0)).alias("own"),
                        (F.struct("lo_end.degree", "lo") <= F.struct("hi_end.degree", "hi")).alias("lo_first"),
                        (F.col("lo_end.through") & F.col("hi_end.through")).alias("through"))


def triangle_weights(pairs: DataFrame) -> DataFrame:
    """``(lo, hi, weight)``: what triangles add to the weights of ``pairs``, where it is not 0."""
    mult = F.col("up") + F.col("down")
    ends = pairs.where("lo != hi")
    later = ends.select(F.when(F.col("lo_first"), F.col("lo")).otherwise(F.col("hi")).alias("small"),
                        F.when(F.col("lo_first"), F.col("hi")).otherwise(F.col("lo")).alias("large"), mult.alias("m_large"))
    adj = later.select(F.col("small").alias("id"), F.col("large").alias("nbr"), F.col("m_large").alias("mult"))
    linked = expand_neighbours(adj, later).where("large < x").drop("part")
    closed = linked.join(ends.select(F.col("lo").alias("large"), F.col("hi").alias("x"), mult.alias("m_far")), ["large", "x"])

    def added(one: str, other: str, *shared: str) -> Column:
        return F.struct(F.least(one, other).alias("lo"), F.greatest(one, other).alias("hi"), F.least(*shared).alias("weight"))

    return (closed.select(F.explode(F.array(added("large", "x", "m_small", "m_large"),
                                            added("small", "large", "m_small", "m_far"),
                                            added("small", "x", "m_large", "m_far"))).alias("pair"))
            .select("pair.*").groupBy("lo", "hi").agg(F.sum("weight").alias("weight")))


def pair_weights(edges: DataFrame, hot: DataFrame | None = None,
                 degree_table: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """``(src, dst, copies, weight, through)``, each distinct pair's shared-neighbour count, 0 included;
    and whether edges repeat so often that writing out their copies has to be spread.

    The pairs are read several times, so they are written once.
    """
    pairs = materialize(neighbour_pairs(edges, hot, degree_table),
                        new_scratch_folder(edges.sparkSession, "neighbour-pairs"))
    weight = (F.col("own") + F.coalesce("weight", F.lit(0))).cast("bigint").alias("weight")
    weighed = pairs.join(triangle_weights(pairs), ["lo", "hi"], "left").select("lo", "hi", "up", "down", weight, "through")
    directed = F.array(F.struct(F.col("lo").alias("src"), F.col("hi").alias("dst"), F.col("up").alias("copies")),
                       F.struct(F.col("hi").alias("src"), F.col("lo").alias("dst"), F.col("down").alias("copies")))
    weights = (weighed.select(F.explode(directed).alias("pair"), "weight", "through").where("pair.copies > 0")
               .select("pair.*", "weight", "through"))
    return weights, often_repeated(pairs.select(F.greatest("up", "down").alias("copies")))


def snn_weights(edges: DataFrame, hot: DataFrame | None = None, degree_table: DataFrame | None = None) -> DataFrame:
    """``(src, dst, weight)``: every edge copy with its shared-neighbour count."""
    pairs, spread = pair_weights(edges, hot, degree_table)
    return repeat_copies(pairs.drop("through"), spread=spread)


def snn_prune(graph: Graph, hot: DataFrame | None = None, degree_table: DataFrame | None = None) -> Graph:
    """Drop edges whose endpoints share no neighbour; the vertex set is unchanged."""
    pairs, spread = pair_weights(graph.edges, hot, degree_table)
    return Graph(graph.vertices, repeat_copies(pairs.where("weight != 0").drop("through"), spread=spread))


def passes_through() -> Column:
    """Whether a vertex of a degree table has both an in-edge and an out-edge."""
    return (F.col("in_degree") > 0) & (F.col("out_degree") > 0)


def kept_vertex_ids(edges: DataFrame, keep: str = "both", degree_table: DataFrame | None = None) -> DataFrame:
    """Vertex ids that survive simplification of ``edges`` (one pass).

    ``keep="both"`` needs an in-edge and an out-edge; ``keep="any"`` needs one
    incident edge, which every vertex of an edge-defined graph has.
    """
    if keep == "any":
        return endpoint_ids(edges)
    if keep != "both":
        raise ValueError(f"keep must be 'both' or 'any', got {keep!r}")
    return (degree_table if degree_table is not None else degrees(edges)).where(passes_through()).select("id")


def simplify_graph(graph: Graph, keep: str = "both", hot: DataFrame | None = None,
                   degree_table: DataFrame | None = None) -> Graph:
    """Shared-neighbour simplification.

    Weights every edge, keeps the vertices that pass ``keep`` in the input
    graph, and keeps the non-zero edge copies whose endpoints are both kept.
    Vertices that lose all their edges stay, as isolated vertices.
    """
    vertices = graph.vertices.join(kept_vertex_ids(graph.edges, keep, degree_table), "id", "left_semi")
    pairs, spread = pair_weights(graph.edges, hot, degree_table)
    pairs = pairs.where("weight != 0 and through" if keep == "both" else "weight != 0").drop("through")
    return Graph(vertices, repeat_copies(pairs, spread=spread).select("src", "dst", "weight"))


def zero_weight_share(edges: DataFrame, hot: DataFrame | None = None,
                      degree_table: DataFrame | None = None) -> DataFrame:
    """One row ``(zero_share, edges)``: the share of edge copies whose endpoints
    share no neighbour, and the edge count.

    Every distinct pair is weighed once and counts with all its copies; the
    share is null without edges.
    """
    zero_copies = F.when(F.col("weight") == 0, F.col("copies")).otherwise(0)
    return pair_weights(edges, hot, degree_table)[0].agg(
        (F.sum(zero_copies) / F.sum("copies")).cast("double").alias("zero_share"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("edges"))
