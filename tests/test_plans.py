"""Plan checks: the operators stay in the JVM and pair nothing with everything."""

from __future__ import annotations

import re

import pytest

from small_tables import edges_df
from labelgraph.graph import build_graph
from labelgraph.operators.skew import SkewPolicy, hot_vertices
from labelgraph.operators.neighbors import adjacency, degrees
from labelgraph.operators.snn import snn_weights
from labelgraph.plans import metrics
from labelgraph.plans.propagation import ASYNCHRONOUS, graph_hot_ids, prepare_adjacency, updated_labels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_or_cartesian_products(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4)]
    g = build_graph(edges_df(spark, pairs))
    lab = g.vertices.selectExpr("id", "id % 2 AS label")
    hot = graph_hot_ids(g.edges, SkewPolicy(max_hot=2, min_hot_degree=1))
    for df in (snn_weights(g.edges, hot), metrics.community_table(g.edges, lab, hot)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_hot_set_is_bounded(spark):
    pairs = [(0, i) for i in range(1, 200)] + [(i, i + 1) for i in range(1, 199)]
    deg = degrees(edges_df(spark, pairs))
    for cap in (1, 2, 5, 50):
        assert hot_vertices(deg, SkewPolicy(max_hot=cap, min_hot_degree=1)).count() <= cap


@pytest.mark.parametrize("policy", [None, SkewPolicy(max_hot=2, min_hot_degree=3)])
def test_votes_are_shuffled_once(spark, policy):
    """Each vote goes to its listener's task, not first to one for its label."""
    g = build_graph(edges_df(spark, [(0, i) for i in range(1, 9)] + [(1, 2), (2, 3)]))
    prep = prepare_adjacency(adjacency(g.edges), "mult", ASYNCHRONOUS, graph_hot_ids(g.edges, policy))
    labels = g.vertices.selectExpr("id", "id AS label")
    plan = _plan(updated_labels(prep, labels, labels, 1, ASYNCHRONOUS))
    prep.release()
    assert not re.search(r"hashpartitioning\(id#\d+L, label#", plan)
    assert re.search(r"hashpartitioning\(id#\d+L(, part#\d+)?, \d+\), REPARTITION", plan)
