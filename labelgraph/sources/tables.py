"""Reading the input tables and building the follower graph from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.graph import Graph, build_graph, smallest_names


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def follow_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` for every follows row; follow times play no part."""
    return table(spark, folder, "follows").select("src", "dst")


def vertex_names(accounts: DataFrame) -> DataFrame:
    """``(id, name)``: one row per account id, its smallest non-null name.

    The kind column is ignored, exact repeats change nothing, and an empty
    string is a name (it sorts first). Null when every row's name is null.
    """
    return smallest_names(accounts.select("account_id", "name"), "account_id", "name")


def follower_graph(spark: SparkSession, folder: str, with_names: bool = True) -> Graph:
    """The follower graph: each follows row is an edge src->dst of weight 1."""
    names = vertex_names(table(spark, folder, "accounts")) if with_names else None
    return build_graph(follow_pairs(spark, folder), names)
