"""Degree-based edge weights for directed label propagation.

For edge u->w the weight is ``1 - out(u) * in(w) / (deg(u) * deg(w))``, with
degrees counted over edge copies and ``deg = in + out``. It lies in [0, 1):
an edge from a pure source to a pure sink carries no weight. Both endpoints
vote with the same value. Products are formed in double precision, where
integers below 2**53 are exact, so they cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.functions.numeric import weight_to_fixed
from labelgraph.operators.copies import distinct_pairs, repeat_copies
from labelgraph.operators.neighbors import degrees
from labelgraph.operators.skew import lookup_join


def directed_pair_weights(edges: DataFrame, hot: DataFrame | None = None,
                          degree_table: DataFrame | None = None) -> DataFrame:
    """``(src, dst, copies, weight double)``: one row per distinct pair."""
    deg = degree_table if degree_table is not None else degrees(edges)
    src_side = deg.select("id", F.col("out_degree").alias("out_u"), F.col("degree").alias("deg_u"))
    dst_side = deg.select("id", F.col("in_degree").alias("in_w"), F.col("degree").alias("deg_w"))
    joined = lookup_join(distinct_pairs(edges), "src", src_side, "id", hot)
    joined = lookup_join(joined, "dst", dst_side, "id", hot)
    ratio = ((F.col("out_u").cast("double") * F.col("in_w").cast("double"))
             / (F.col("deg_u").cast("double") * F.col("deg_w").cast("double")))
    return joined.select("src", "dst", "copies", (F.lit(1.0) - ratio).alias("weight"))


def directed_edge_weights(edges: DataFrame, hot: DataFrame | None = None,
                          degree_table: DataFrame | None = None) -> DataFrame:
    """``(src, dst, weight double)``: one row per edge copy."""
    return repeat_copies(directed_pair_weights(edges, hot, degree_table))


def fixed_point_weights(edges: DataFrame, hot: DataFrame | None = None,
                        degree_table: DataFrame | None = None) -> DataFrame:
    """``(src, dst, copies, weight)``: a copy's directed weight as integer units of 1e-9."""
    real = directed_pair_weights(edges, hot, degree_table)
    return real.select("src", "dst", "copies", weight_to_fixed(F.col("weight")).alias("weight"))
