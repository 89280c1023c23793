"""Detection runs, run reports and parameter sweeps.

A *run* loads a graph, optionally simplifies it by shared neighbours, and
runs one algorithm: ``LPA`` (asynchronous, two blocks by id), ``LPA_shuffle``
(blocks drawn by a seeded hash), ``LPA_pregel`` and ``LPA_spark``
(synchronous; the same computation), ``DLPA`` (directed weights) or ``SLPA``
(overlapping). A *report* scores a run in one row; metrics use the simplified
graph when there is one, and overlapping runs have no quality metrics.

A sweep runs many configurations as one Spark job per algorithm family: the
graph work is shared, each family runs once to its largest step count while
saving labels at every requested step, and every configuration reads its own
snapshot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.graph import Graph
from labelgraph.operators.snn import simplify_graph
from labelgraph.operators.skew import DEFAULT_POLICY, SkewPolicy
from labelgraph.plans import metrics
from labelgraph.plans.propagation import ALGORITHMS, degrees_and_hubs, graph_hot_ids, run_algorithm
from labelgraph.plans.slpa import slpa_memory, slpa_threshold
from labelgraph.session import materialize, new_scratch_folder, run_together

DEFAULTS = {"algorithm": "LPA", "steps": 10, "simplify": False, "r": 0.05}

#: Independent runs of a sweep whose jobs share the cluster at any time.
CONCURRENT_RUNS = 6

REPORT_SCHEMA = (
    "algorithm string, steps int, simplified boolean, "
    "separability_max double, separability_min double, separability_avg double, separability_median double, "
    "density_max double, density_min double, density_avg double, density_median double, "
    "modularity double, communities bigint, r double")


@dataclass(frozen=True)
class RunConfig:
    algorithm: str = DEFAULTS["algorithm"]
    steps: int = DEFAULTS["steps"]
    simplify: bool = DEFAULTS["simplify"]
    r: float | None = None
    metrics: bool = False
    communities: bool = False

    def check(self) -> None:
        reason = first_failed_rule(self.algorithm, self.steps, self.r, self.metrics)
        if reason is not None:
            raise ValueError(f"invalid run configuration {self}: {reason}")


def first_failed_rule(algorithm, steps, r, wants_metrics) -> str | None:
    """The reason a configuration cannot run, or None (plain Python values)."""
    if algorithm not in ALGORITHMS:
        return f"unknown algorithm {algorithm!r}"
    if steps is None or steps < 1:
        return "steps must be at least 1"
    if r is not None and not 0.0 <= r <= 1.0:
        return "r must lie in [0, 1]"
    if wants_metrics and algorithm == "SLPA":
        return "quality metrics need disjoint communities, not SLPA"
    return None


def validate_configs(configs: DataFrame) -> DataFrame:
    """``(config_id, valid, reason)``: the first failed rule of each configuration."""
    known = F.col("algorithm").isin(*ALGORITHMS)
    reason = (F.when(F.col("algorithm").isNull() | ~known, F.lit("unknown algorithm"))
              .when(F.col("steps").isNull() | (F.col("steps") < 1), F.lit("steps must be at least 1"))
              .when(F.col("r").isNotNull() & ((F.col("r") < 0) | (F.col("r") > 1)), F.lit("r must lie in [0, 1]"))
              .when(F.coalesce(F.col("metrics"), F.lit(False)) & (F.col("algorithm") == "SLPA"),
                    F.lit("quality metrics need disjoint communities, not SLPA")))
    return configs.select("config_id", reason.isNull().alias("valid"), reason.alias("reason"))


def require_valid_configs(configs: DataFrame) -> None:
    """Refuse to start a sweep when any configuration is invalid."""
    bad = validate_configs(configs).where(~F.col("valid"))
    first = bad.orderBy("config_id").limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(f"configuration {row['config_id']} cannot run: {row['reason']}")


def prepare_graph(graph: Graph, simplify: bool, policy: SkewPolicy | None = DEFAULT_POLICY) -> Graph:
    """The graph a run works on: as given, or simplified and written once.

    The simplified graph feeds hub detection, the adjacency and every metric,
    so its edges and vertices are materialized instead of re-planned.
    """
    if not simplify:
        return graph
    spark = graph.edges.sparkSession
    deg, hot = degrees_and_hubs(graph.edges, policy)
    simple = simplify_graph(graph, "both", hot, deg)
    folder = new_scratch_folder(spark, "simplified")
    return Graph(materialize(simple.vertices, f"{folder}/vertices"),
                 materialize(simple.edges, f"{folder}/edges"))


def detect_communities(graph: Graph, algorithm: str = DEFAULTS["algorithm"],
                       steps: int = DEFAULTS["steps"], simplify: bool = DEFAULTS["simplify"],
                       r: float = DEFAULTS["r"], policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Whole detection run: ``(id, label)``, or ``(id, labels)`` for SLPA."""
    RunConfig(algorithm, steps, simplify, r).check()
    g = prepare_graph(graph, simplify, policy)
    if algorithm == "SLPA":
        return slpa_threshold(slpa_memory(g, steps, policy=policy)[steps], r)
    return run_algorithm(g, algorithm, steps, policy)[steps]


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def report_row(graph: Graph, labels: DataFrame | None, algorithm: str, steps: int,
               simplified: bool, wants_metrics: bool = True, wants_communities: bool = True,
               r: float | None = None, cover: DataFrame | None = None,
               policy: SkewPolicy | None = DEFAULT_POLICY, hot: DataFrame | None = None) -> DataFrame:
    """One report row (see ``REPORT_SCHEMA``) for a finished run.

    ``labels`` is a disjoint labelling; ``cover`` the ``(id, labels)`` result
    of an overlapping run. The per-community table is materialized once and
    all statistics read it. ``hot`` passes the graph's hub set when the
    caller already has it; otherwise it is derived under ``policy``.
    """
    spark = graph.edges.sparkSession
    head = [F.lit(algorithm).alias("algorithm"), F.lit(steps).cast("int").alias("steps"),
            F.lit(simplified).alias("simplified")]
    stat_names = [f"{m}_{s}" for m in ("separability", "density") for s in ("max", "min", "avg", "median")]
    r_col = (F.lit(r).cast("double") if algorithm == "SLPA" and r is not None else _null("double")).alias("r")
    one = spark.range(1)
    if wants_metrics and labels is not None:
        if hot is None:
            hot = graph_hot_ids(graph.edges, policy)
        table = materialize(metrics.community_table(graph.edges, labels, hot),
                            new_scratch_folder(spark, "communities"))
        quality = metrics.community_quality(table)
        sep = metrics.metric_statistics(quality, "separability").select(
            *[F.col(s).alias(f"separability_{'avg' if s == 'mean' else s}") for s in ("max", "min", "mean", "median")])
        den = metrics.metric_statistics(quality, "density").select(
            *[F.col(s).alias(f"density_{'avg' if s == 'mean' else s}") for s in ("max", "min", "mean", "median")])
        mod = metrics.modularity_from_table(table)
        one = one.crossJoin(sep).crossJoin(den).crossJoin(mod)
        count_source = table.select("label")
    else:
        one = one.select(*[_null("double").alias(c) for c in stat_names], _null("double").alias("modularity"))
        count_source = labels
    if wants_communities:
        if cover is not None:
            counted = metrics.overlapping_community_count(cover)
        else:
            counted = metrics.community_count(count_source)
        one = one.crossJoin(counted)
    else:
        one = one.select("*", _null("bigint").alias("communities"))
    return one.select(*head, *stat_names, "modularity", "communities", r_col)


def run_report(graph: Graph, config: RunConfig, policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Run one configuration and return its report row."""
    config.check()
    g = prepare_graph(graph, config.simplify, policy)
    if config.algorithm == "SLPA":
        r = config.r if config.r is not None else DEFAULTS["r"]
        cover = slpa_threshold(slpa_memory(g, config.steps, policy=policy)[config.steps], r)
        return report_row(g, None, "SLPA", config.steps, config.simplify, False,
                          config.communities, r, cover, policy)
    labels = run_algorithm(g, config.algorithm, config.steps, policy)[config.steps]
    return report_row(g, labels, config.algorithm, config.steps, config.simplify,
                      config.metrics, config.communities, None, None, policy)


def _family(algorithm: str) -> str:
    return "sync" if algorithm in ("LPA_pregel", "LPA_spark") else algorithm


def parameter_sweep(graph: Graph, configs: DataFrame,
                    policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """One report row per configuration (with ``config_id``), sharing graph work.

    The configuration table is a small parameter list and is read on the
    driver; graph data never is. Configurations are grouped by algorithm
    family and simplification; each group runs once to its largest step
    count, saving labels (or memories) at each requested step. The groups do
    not depend on each other, so Spark gets the jobs of several at a time.
    """
    require_valid_configs(configs)
    spark = graph.edges.sparkSession
    rows = configs.select("config_id", "algorithm", "steps", "simplify", "r", "metrics",
                          "communities").collect()
    out_folder = new_scratch_folder(spark, "sweep-reports")
    groups: dict[tuple[str, bool], list] = {}
    for row in rows:
        groups.setdefault((_family(row["algorithm"]), bool(row["simplify"])), []).append(row)
    graphs: dict[bool, Graph] = {}
    hubs: dict[bool, DataFrame | None] = {}
    for simplify in sorted({simplify for _, simplify in groups}):
        graphs[simplify] = prepare_graph(graph, simplify, policy)
        hub_set = graph_hot_ids(graphs[simplify].edges, policy)
        hubs[simplify] = hub_set.persist(StorageLevel.MEMORY_AND_DISK) if hub_set is not None else None

    def run_group(family: str, simplify: bool, members: list) -> None:
        g = graphs[simplify]
        wanted = tuple(sorted({int(m["steps"]) for m in members}))
        if family == "SLPA":
            snaps = slpa_memory(g, max(wanted), policy=policy, snapshot_steps=wanted)
        else:
            snaps = run_algorithm(g, members[0]["algorithm"], max(wanted), policy, wanted)
        for m in sorted(members, key=lambda x: x["config_id"]):
            steps = int(m["steps"])
            if family == "SLPA":
                r = m["r"] if m["r"] is not None else DEFAULTS["r"]
                cover = slpa_threshold(snaps[steps], r)
                row_df = report_row(g, None, "SLPA", steps, simplify, False,
                                    bool(m["communities"]), r, cover, policy)
            else:
                row_df = report_row(g, snaps[steps], m["algorithm"], steps, simplify,
                                    bool(m["metrics"]), bool(m["communities"]), None, None, policy,
                                    hubs[simplify])
            (row_df.select(F.lit(m["config_id"]).cast("bigint").alias("config_id"), "*")
             .write.parquet(f"{out_folder}/{m['config_id']}"))

    with ThreadPoolExecutor(CONCURRENT_RUNS) as pool:
        # The longest runs start first.
        started = [pool.submit(inheritable_thread_target(spark)(run_group), family, simplify, members)
                   for (family, simplify), members in sorted(
                       groups.items(), key=lambda group: -max(int(m["steps"]) for m in group[1]))]
        for run in started:
            run.result()
    for hub_set in hubs.values():
        if hub_set is not None:
            hub_set.unpersist()
    return spark.read.parquet(*(f"{out_folder}/{row['config_id']}" for row in rows))


def sweep_community_counts(graph: Graph, configs: DataFrame,
                           policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Community counts for the synchronous configurations, one shared run per
    simplification setting, counted at every requested step. The runs go side by side."""
    require_valid_configs(configs)
    spark = graph.edges.sparkSession
    sync = (configs.where(F.col("algorithm").isin("LPA_pregel", "LPA_spark"))
            .select("config_id", "algorithm", "steps", "simplify"))
    rows = sync.select("config_id", "algorithm", "steps", "simplify").collect()

    def count_runs(simplify: bool) -> DataFrame:
        members = [r for r in rows if bool(r["simplify"]) == simplify]
        wanted = tuple(sorted({int(r["steps"]) for r in members}))
        g = prepare_graph(graph, simplify, policy)
        snaps = run_algorithm(g, "LPA_pregel", max(wanted), policy, wanted)
        counts = None
        for step in wanted:
            c = metrics.community_count(snaps[step]).select(F.lit(step).cast("int").alias("steps"), "communities")
            counts = c if counts is None else counts.unionByName(c)
        counts = materialize(counts, new_scratch_folder(spark, "sweep-counts"))
        return (sync.where(F.col("simplify") == F.lit(simplify))
                .join(counts, "steps")
                .select("config_id", "algorithm", "steps", "simplify", "communities"))

    parts = run_together(spark, {simplify: partial(count_runs, simplify)
                                 for simplify in sorted({bool(r["simplify"]) for r in rows})})
    out = None
    for part in parts.values():
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "config_id bigint, algorithm string, steps int, simplify boolean, communities bigint")
    return out
