"""A sweep that shares graph work equals the separate runs it replaces."""

from __future__ import annotations

from small_tables import edges_df
from labelgraph.graph import build_graph
from labelgraph.plans import metrics
from labelgraph.plans.propagation import lpa_pregel
from labelgraph.plans.report import prepare_graph, sweep_community_counts

# Two triangles joined by a bridge, a reciprocal pair and a self-loop.
PAIRS = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (7, 8), (8, 7), (8, 8), (6, 7)]


def test_sweep_counts_equal_separate_runs(spark):
    graph = build_graph(edges_df(spark, PAIRS))
    configs = spark.createDataFrame(
        [(1, "LPA_pregel", 1, False, None, True, True),
         (2, "LPA_spark", 3, False, None, False, True),
         (3, "LPA_pregel", 3, True, None, True, True),
         (4, "LPA", 3, False, None, True, True),
         (5, "SLPA", 3, False, 0.1, False, True)],
        "config_id bigint, algorithm string, steps int, simplify boolean, r double, "
        "metrics boolean, communities boolean")
    got = {r.config_id: (r.algorithm, r.steps, r.simplify, r.communities)
           for r in sweep_community_counts(graph, configs).collect()}
    assert set(got) == {1, 2, 3}
    for cid, (algorithm, steps, simplify, count) in got.items():
        g = prepare_graph(graph, simplify)
        alone = metrics.community_count(lpa_pregel(g, steps)).first()["communities"]
        assert count == alone, cid
    assert got[1][:3] == ("LPA_pregel", 1, False)


def test_parameter_sweep_rows_equal_single_runs(spark):
    from labelgraph.plans.report import RunConfig, parameter_sweep, run_report

    graph = build_graph(edges_df(spark, PAIRS))
    configs = spark.createDataFrame(
        [(1, "LPA_pregel", 2, False, None, True, True),
         (2, "LPA", 2, True, None, True, True),
         (3, "SLPA", 2, False, 0.3, False, True)],
        "config_id bigint, algorithm string, steps int, simplify boolean, r double, "
        "metrics boolean, communities boolean")
    swept = {r.config_id: tuple(r)[1:] for r in parameter_sweep(graph, configs).collect()}
    for row in configs.collect():
        config = RunConfig(row.algorithm, row.steps, row.simplify, row.r, row.metrics, row.communities)
        alone = tuple(run_report(graph, config).first())
        assert swept[row.config_id] == alone, row.config_id
