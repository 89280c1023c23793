"""Properties of the propagation operators that hold for any input."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from small_tables import edges_df
from labelgraph.graph import build_graph
from labelgraph.operators.skew import SkewPolicy
from labelgraph.plans import propagation as prop

# a tiny threshold so the hub path (salted joins, broadcast hub labels) runs
HUB_POLICY = SkewPolicy(max_hot=4, min_hot_degree=3)


def star_and_triangles(spark):
    pairs = [(100, i) for i in range(1, 13)] + [(i, 100) for i in range(1, 5)]
    pairs += [(20, 21), (21, 22), (22, 20), (22, 22), (30, 31), (31, 30), (31, 30)]
    return pairs


@pytest.mark.parametrize("runner", [prop.lpa_pregel, prop.lpa, prop.lpa_shuffle, prop.dlpa])
def test_hub_path_gives_same_labels(spark, runner):
    g = build_graph(edges_df(spark, star_and_triangles(spark)))
    plain = {r.id: r.label for r in runner(g, 3, policy=None).collect()}
    salted = {r.id: r.label for r in runner(g, 3, policy=HUB_POLICY).collect()}
    assert plain == salted


@pytest.mark.parametrize("runner", [prop.lpa_pregel, prop.lpa, prop.dlpa])
def test_independent_of_partitioning_and_row_order(spark, runner):
    pairs = star_and_triangles(spark)
    a = build_graph(edges_df(spark, pairs))
    b = build_graph(edges_df(spark, list(reversed(pairs))).repartition(7))
    assert sorted(runner(a, 4).collect()) == sorted(runner(b, 4).collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=1, max_size=30))
def test_labels_stay_inside_components(spark, pairs):
    g = build_graph(edges_df(spark, pairs))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    for runner in (prop.lpa_pregel, prop.lpa):
        for r in runner(g, 3).collect():
            assert find(r.label) == find(r.id)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(1, 9)), min_size=1, max_size=40))
def test_salted_shared_neighbour_weights_equal_plain(spark, pairs):
    from labelgraph.operators.neighbors import degrees
    from labelgraph.operators.skew import hot_vertices
    from labelgraph.operators.snn import snn_weights

    edges = build_graph(edges_df(spark, pairs + [(100, i) for i in range(1, 8)])).edges
    hot = hot_vertices(degrees(edges), SkewPolicy(max_hot=3, min_hot_degree=2))
    plain = sorted(tuple(r) for r in snn_weights(edges).collect())
    salted = sorted(tuple(r) for r in snn_weights(edges, hot).collect())
    assert plain == salted
