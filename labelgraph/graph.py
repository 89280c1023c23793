"""The directed property multigraph, held as two DataFrames.

``Graph.edges`` has one row per edge copy: ``src bigint, dst bigint,
weight bigint``. Parallel edges and self-loops are kept. ``Graph.vertices``
has one row per vertex: ``id bigint, name string``. The edges define the
vertex set: a named account that no edge touches is not a vertex, and an
endpoint without a name is called ``"Default"``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NAME = "Default"


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids among the ``src`` and ``dst`` of ``edges``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def graph_fingerprint(edges: DataFrame) -> str:
    """A text that differs between graphs with different edges, whatever the order of their rows."""
    total = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return ":".join(map(str, edges.agg(F.count("*"), total).first()))


def unit_edges(pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edge table with weight 1 per row; every row stays, repeats included."""
    return pairs.select(
        F.col(src).cast("bigint").alias("src"),
        F.col(dst).cast("bigint").alias("dst"),
        F.lit(1).cast("bigint").alias("weight"),
    )


def smallest_names(rows: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """One name per id: the smallest non-null name, by code point.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point; case, white space and Unicode form are kept as stored. An id whose
    names are all null gets a null name.
    """
    return rows.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.min(name_col).alias("name"))


def name_vertices(ids: DataFrame, names: DataFrame | None) -> DataFrame:
    """Attach names (one row per id) to vertex ids, defaulting to ``"Default"``."""
    if names is None:
        return ids.select("id", F.lit(DEFAULT_NAME).alias("name"))
    return (ids.join(names.select("id", "name"), "id", "left")
            .select("id", F.coalesce(F.col("name"), F.lit(DEFAULT_NAME)).alias("name")))


def build_graph(edges: DataFrame, names: DataFrame | None = None) -> Graph:
    """Graph from an edge DataFrame (``src``, ``dst``) and optional names.

    ``names`` holds ``id`` and ``name`` with at most one row per id (see
    :func:`smallest_names`). Every edge row becomes an edge of weight 1.
    """
    unit = unit_edges(edges)
    return Graph(name_vertices(endpoint_ids(unit), names), unit)
