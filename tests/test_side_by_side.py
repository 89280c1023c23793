"""Runs that do not depend on each other share the cluster."""

from __future__ import annotations

from threading import Barrier

from small_tables import edges_df
from labelgraph.graph import build_graph
from labelgraph.plans import report


def test_counts_with_and_without_simplification_run_side_by_side(spark, monkeypatch):
    graph = build_graph(edges_df(spark, [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4)]))
    configs = spark.createDataFrame(
        [(1, "LPA_pregel", 3, False, None, False, True), (2, "LPA_spark", 3, True, None, False, True)],
        "config_id bigint, algorithm string, steps int, simplify boolean, r double, metrics boolean, communities boolean")
    both_started = Barrier(2, timeout=60)
    run = report.run_algorithm

    def run_with_the_other(*args):
        both_started.wait()
        return run(*args)

    monkeypatch.setattr(report, "run_algorithm", run_with_the_other)
    found = report.sweep_community_counts(graph, configs).collect()
    assert {row["config_id"]: row["communities"] for row in found} == {1: 2, 2: 2}
