"""Jobs that score a known team assignment of the follower graph.

The team labelling gives each vertex its smallest team id, or its own id when
it has no team. It is a ready-made partition for measuring community quality
and for the vote and choice operators that propagation is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.graph import Graph
from labelgraph.operators.labels import team_cover, team_labels
from labelgraph.operators.neighbors import adjacency, degrees, weighted_adjacency
from labelgraph.operators.votes import label_votes, top_label, top_label_hashed, weighted_pick
from labelgraph.operators.weights import fixed_point_weights
from labelgraph.plans import metrics
from labelgraph.plans.propagation import graph_hot_ids
from labelgraph.plans.report import report_row
from labelgraph.plans.slpa import threshold_counts
from labelgraph.session import materialize, new_scratch_folder
from labelgraph.sources.tables import follower_graph, table


def _team_graph(spark: SparkSession, folder: str) -> tuple[Graph, DataFrame, DataFrame]:
    g = follower_graph(spark, folder, with_names=False)
    labels = team_labels(g.vertices, table(spark, folder, "teams"))
    return g, labels, graph_hot_ids(g.edges)


def team_labelling(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, label)``: each vertex's smallest team, or its own id."""
    return _team_graph(spark, folder)[1]


def team_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members and size of each team community."""
    return metrics.community_members(_team_graph(spark, folder)[1])


def team_edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size, possible, internal and outgoing edge counts per team community."""
    g, labels, hot = _team_graph(spark, folder)
    return metrics.community_edge_counts(g.edges, labels, hot)


def team_density(spark: SparkSession, folder: str) -> DataFrame:
    g, labels, hot = _team_graph(spark, folder)
    return metrics.density(g.edges, labels, hot)


def team_separability(spark: SparkSession, folder: str) -> DataFrame:
    g, labels, hot = _team_graph(spark, folder)
    return metrics.separability(g.edges, labels, hot)


def team_modularity(spark: SparkSession, folder: str) -> DataFrame:
    g, labels, hot = _team_graph(spark, folder)
    return metrics.modularity(g.edges, labels, hot)


def team_modularity_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Order-dependent pairwise modularity, pairs taken by ascending id."""
    g, labels, hot = _team_graph(spark, folder)
    return metrics.modularity_ordered_pairs(g.edges, labels, hot)


def team_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-team cohesion: size, edge counts, density and separability."""
    g, labels, hot = _team_graph(spark, folder)
    quality = metrics.community_quality(metrics.community_edge_counts(g.edges, labels, hot))
    return quality.select("label", "n", "internal", "total_out", "density", "separability")


def team_density_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Max, min, mean and exact median of team community density."""
    g, labels, hot = _team_graph(spark, folder)
    counts = materialize(metrics.community_edge_counts(g.edges, labels, hot),
                         new_scratch_folder(spark, "team-counts"))
    return metrics.metric_statistics(counts.select(metrics.density_expr().alias("density")), "density")


def team_density_statistics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`team_density_statistics` with an approximate median."""
    g, labels, hot = _team_graph(spark, folder)
    counts = metrics.community_edge_counts(g.edges, labels, hot)
    return metrics.approx_metric_statistics(counts.select(metrics.density_expr().alias("density")), "density")


def team_community_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.community_count(_team_graph(spark, folder)[1])


def team_community_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_community_count(_team_graph(spark, folder)[1])


def team_overlapping_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct teams across the vertices' team lists (a stand-in cover)."""
    g = follower_graph(spark, folder, with_names=False)
    return metrics.overlapping_community_count(team_cover(g.vertices, table(spark, folder, "teams")))


def team_report(spark: SparkSession, folder: str) -> DataFrame:
    """One report row scoring the team labelling."""
    g, labels, _ = _team_graph(spark, folder)
    row = report_row(g, labels, "teams", 0, False, True, True)
    return row.drop("algorithm", "steps", "simplified", "r")


def team_votes(spark: SparkSession, folder: str) -> DataFrame:
    """How many neighbour entries of each vertex carry each team label."""
    g, labels, hot = _team_graph(spark, folder)
    return label_votes(adjacency(g.edges), labels, hot)


def team_votes_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Team-label votes where each entry votes with its edge's directed weight."""
    g, labels, hot = _team_graph(spark, folder)
    adj = weighted_adjacency(fixed_point_weights(g.edges, hot, degrees(g.edges)))
    return label_votes(adj, labels, hot, score="w")


def team_top_label(spark: SparkSession, folder: str) -> DataFrame:
    return top_label(team_votes(spark, folder))


def team_top_label_hashed(spark: SparkSession, folder: str) -> DataFrame:
    return top_label_hashed(team_votes(spark, folder), step=1)


def team_weighted_pick(spark: SparkSession, folder: str) -> DataFrame:
    g, labels, hot = _team_graph(spark, folder)
    return weighted_pick(label_votes(adjacency(g.edges), labels, hot), hot)


def team_threshold(spark: SparkSession, folder: str, r: float = 0.5) -> DataFrame:
    """Frequency threshold applied to each account's list of team rows."""
    return threshold_counts(table(spark, folder, "teams"), "account_id", "team_id", r, "frequency")


def team_threshold_distinct_floor(spark: SparkSession, folder: str, r: float = 0.05) -> DataFrame:
    """The integer threshold (count div distinct labels) applied to each account's team rows."""
    return threshold_counts(table(spark, folder, "teams"), "account_id", "team_id", r, "distinct_floor")
