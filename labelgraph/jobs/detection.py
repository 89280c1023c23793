"""Community-detection jobs on the follower graph: propagation runs, overlapping
communities, run reports and sweeps over run configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.graph import Graph, graph_fingerprint
from labelgraph.operators.labels import smallest_group
from labelgraph.plans import metrics
from labelgraph.plans import propagation as prop
from labelgraph.plans.report import (RunConfig, detect_communities, parameter_sweep, prepare_graph, run_report,
                                     sweep_community_counts, validate_configs)
from labelgraph.plans.slpa import slpa_memory, slpa_threshold
from labelgraph.session import new_scratch_folder, state_folder
from labelgraph.sources.report_csv import append_report
from labelgraph.sources.tables import follower_graph, table

SLPA_STEPS = 20
SLPA_R = 0.05


def _graph(spark: SparkSession, folder: str) -> Graph:
    return follower_graph(spark, folder, with_names=False)


def pregel_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Synchronous propagation, ties to the smallest label."""
    return prop.lpa_pregel(_graph(spark, folder), steps)


def library_baseline_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """The library-style synchronous baseline (same rule as :func:`pregel_labels`)."""
    return prop.lpa_spark(_graph(spark, folder), steps)


def async_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Asynchronous propagation in two blocks by id, seeded tie-breaks."""
    return prop.lpa(_graph(spark, folder), steps)


def one_sweep_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Asynchronous propagation with a single step."""
    return prop.lpa(_graph(spark, folder), 1)


def shuffled_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Asynchronous propagation with a seeded visiting order drawn once."""
    return prop.lpa_shuffle(_graph(spark, folder), steps)


def directed_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Directed propagation: neighbours vote with degree-based weights."""
    return prop.dlpa(_graph(spark, folder), steps)


def pregel_snapshots(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """``(step, id, label)`` after each step of one synchronous run."""
    return prop.lpa_pregel_snapshots(_graph(spark, folder), steps)


def pregel_resumable(spark: SparkSession, folder: str, steps: int = 10,
                     saved_labels: str | None = None) -> DataFrame:
    """Synchronous propagation saving labels after every step; started again
    with the same ``saved_labels`` folder it continues from the last saved step.
    Labels are kept apart by the graph they belong to, so a changed graph starts anew."""
    graph = _graph(spark, folder)
    fingerprint = graph_fingerprint(graph.edges)
    state = (f"{saved_labels}/graph-{fingerprint.replace(':', '-')}" if saved_labels
             else state_folder(spark, "pregel-state", fingerprint))
    return prop.lpa_pregel_resumable(graph, steps, state)


def pregel_simplified_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Synchronous propagation on the shared-neighbour simplified graph."""
    return prop.lpa_pregel(prepare_graph(_graph(spark, folder), True), steps)


def async_simplified_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Asynchronous propagation on the shared-neighbour simplified graph."""
    return prop.lpa(prepare_graph(_graph(spark, folder), True), steps)


def shuffled_simplified_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Asynchronous propagation in seeded random order on the simplified graph."""
    return prop.lpa_shuffle(prepare_graph(_graph(spark, folder), True), steps)


def directed_simplified_labels(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Directed propagation on the shared-neighbour simplified graph."""
    return prop.dlpa(prepare_graph(_graph(spark, folder), True), steps)


def pregel_community_quality(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Communities of a 5-step synchronous run with size, density, separability."""
    g = _graph(spark, folder)
    labels = prop.lpa_pregel(g, steps)
    counts = metrics.community_edge_counts(g.edges, labels, prop.graph_hot_ids(g.edges))
    return metrics.community_quality(counts).select(
        "label", F.col("n").alias("size"), "density", "separability")


def pregel_modularity(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Directed modularity and community count of a synchronous run."""
    g = _graph(spark, folder)
    labels = prop.lpa_pregel(g, steps)
    table_ = metrics.community_table(g.edges, labels, prop.graph_hot_ids(g.edges))
    return metrics.modularity_from_table(table_).crossJoin(
        table_.agg(F.count(F.lit(1)).cast("bigint").alias("communities")))


def slpa_memories(spark: SparkSession, folder: str, steps: int = SLPA_STEPS) -> DataFrame:
    """Speaker-listener memories after ``steps`` steps."""
    return slpa_memory(_graph(spark, folder), steps)[steps]


def slpa_cover(spark: SparkSession, folder: str, steps: int = SLPA_STEPS, r: float = SLPA_R) -> DataFrame:
    """Overlapping communities by the frequency threshold."""
    memory = slpa_memory(_graph(spark, folder), steps)[steps]
    return slpa_threshold(memory, r, "frequency")


def slpa_cover_distinct_floor(spark: SparkSession, folder: str, steps: int = SLPA_STEPS,
                              r: float = SLPA_R) -> DataFrame:
    """Overlapping communities by the integer rule: two appends per step and
    the integer count-over-distinct threshold."""
    memory = slpa_memory(_graph(spark, folder), steps, copies=2)[steps]
    return slpa_threshold(memory, r, "distinct_floor")


def slpa_community_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of overlapping communities of a 20-step run with r = 0.05."""
    return metrics.overlapping_community_count(slpa_cover(spark, folder))


def detection_run(spark: SparkSession, folder: str, algorithm: str = "LPA", steps: int = 10,
                  simplify: bool = False, r: float = 0.05) -> DataFrame:
    """A whole detection run with the defaults (asynchronous propagation, 10
    steps, full graph), labelled vertices with their account names."""
    g = follower_graph(spark, folder)
    result = detect_communities(g, algorithm, steps, simplify, r)
    return g.vertices.join(result, "id")


def pregel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report row of a 5-step synchronous run on the full graph."""
    return run_report(_graph(spark, folder),
                      RunConfig("LPA_pregel", 5, False, None, metrics=True, communities=True))


def append_pregel_report(spark: SparkSession, folder: str, results_folder: str | None = None) -> DataFrame:
    """Append the synchronous run's report line to ``results_folder`` (a new
    scratch folder by default) and return every line in it."""
    target = results_folder or new_scratch_folder(spark, "results")
    return append_report(pregel_report(spark, folder), target)


def config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every run configuration, with the first failed rule."""
    return validate_configs(table(spark, folder, "sweep_configs"))


def sweep(spark: SparkSession, folder: str) -> DataFrame:
    """One report row per run configuration, sharing the graph work."""
    return parameter_sweep(_graph(spark, folder), table(spark, folder, "sweep_configs"))


def sweep_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Community counts of the synchronous configurations from shared runs."""
    return sweep_community_counts(_graph(spark, folder), table(spark, folder, "sweep_configs"))


def pregel_team_agreement(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """How well the communities of a synchronous run recover the known teams:
    per community, its size, how many members have a team, the commonest team
    and the share of members with a team that belong to it."""
    g = _graph(spark, folder)
    labels = prop.lpa_pregel(g, steps)
    teams = smallest_group(table(spark, folder, "teams"), "account_id", "team_id")
    return metrics.group_agreement(labels, teams.select("id", F.col("label").alias("group"))).select(
        "label", "size", "known", F.col("top_group").alias("top_team"), "top_count", "purity")
