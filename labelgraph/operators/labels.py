"""Disjoint labellings of the vertices: ``labels(id, label)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each vertex from ``labels`` where it has a row, else with its id.

    ``labels`` must hold at most one row per id; rows for ids outside
    ``vertices`` are ignored.
    """
    return (vertices.select("id")
            .join(labels.select("id", F.col("label").alias("_given")), "id", "left")
            .select("id", F.coalesce("_given", "id").alias("label")))


def smallest_group(rows: DataFrame, id_col: str, group_col: str) -> DataFrame:
    """``(id, label)``: the smallest ``group_col`` per ``id_col``; repeats change nothing."""
    return rows.groupBy(F.col(id_col).alias("id")).agg(F.min(group_col).alias("label"))


def team_labels(vertices: DataFrame, teams: DataFrame) -> DataFrame:
    """Label every vertex with its smallest known team, or its own id."""
    return with_labels(vertices, smallest_group(teams, "account_id", "team_id"))


def team_cover(vertices: DataFrame, teams: DataFrame) -> DataFrame:
    """``(id, labels)``: the distinct teams of each vertex, sorted; empty when none."""
    lists = teams.groupBy(F.col("account_id").alias("id")).agg(
        F.sort_array(F.collect_set("team_id")).alias("labels"))
    return (vertices.select("id").join(lists, "id", "left")
            .select("id", F.coalesce("labels", F.array().cast("array<bigint>")).alias("labels")))
