"""Streaming jobs over a folder of tables: each processes the files available
now, keeping its state and output in folders that a restart reuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelgraph.session import state_folder
from labelgraph.sources.tables import table, vertex_names
from labelgraph.streaming.graph_streams import run_degrees, run_edge_lines, run_vertices


def _folders(spark: SparkSession, folder: str, purpose: str, out_folder: str | None) -> tuple[str, str]:
    base = out_folder or state_folder(spark, purpose, folder)
    return f"{base}/table", f"{base}/checkpoint"


def degrees_stream(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Running in-, out- and total degree per account as follows rows arrive."""
    out, ckpt = _folders(spark, folder, "degrees-stream", out_folder)
    schema = table(spark, folder, "follows").schema
    return run_degrees(spark, folder, out, ckpt, schema)


def vertices_stream(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The named vertex table, grown incrementally as follows rows arrive."""
    out, ckpt = _folders(spark, folder, "vertices-stream", out_folder)
    schema = table(spark, folder, "follows").schema
    names = vertex_names(table(spark, folder, "accounts"))
    return run_vertices(spark, folder, names, out, ckpt, schema)


def edge_lines_stream(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Edge CSV lines parsed as they arrive; unparsable lines set aside."""
    base = out_folder or state_folder(spark, "edge-lines-stream", folder)
    schema = table(spark, folder, "edge_lines").schema
    return run_edge_lines(spark, folder, f"{base}/parsed", f"{base}/rejected", f"{base}/checkpoint", schema)
