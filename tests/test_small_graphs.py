"""Exact values on small hand-made graphs (repeats, self-loops, sinks)."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from small_tables import edges_df, rows
from labelgraph.functions.hashing import seeded_hash
from labelgraph.graph import Graph, build_graph, endpoint_ids
from labelgraph.operators.labels import with_labels
from labelgraph.operators.neighbors import degrees, neighbor_ids
from labelgraph.operators.snn import simplify_graph, snn_weights
from labelgraph.operators.weights import directed_edge_weights
from labelgraph.plans import metrics
from labelgraph.plans.propagation import lpa_pregel, lpa_pregel_snapshots

BRIDGE = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4)]
MULTI = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 3), (3, 4)]
FEED_FORWARD = [(1, 2), (1, 3), (2, 3)]
PAIR = [(1, 2)]


def graph(spark, pairs):
    return build_graph(edges_df(spark, pairs))


@pytest.mark.parametrize("pairs, ins, outs", [
    (BRIDGE, [1, 1, 1, 2, 1, 1], [1, 1, 2, 1, 1, 1]),
    (MULTI, [2, 2, 2, 1], [2, 2, 3, 0]),
    (FEED_FORWARD, [0, 1, 2], [2, 1, 0]),
])
def test_degrees(spark, pairs, ins, outs):
    got = rows(degrees(edges_df(spark, pairs)), "id", "in_degree", "out_degree", "degree")
    assert [r[1] for r in got] == ins
    assert [r[2] for r in got] == outs
    assert [r[3] for r in got] == [i + o for i, o in zip(ins, outs)]


@pytest.mark.parametrize("pairs, weights", [
    (BRIDGE, [1, 1, 1, 0, 1, 1, 1]),
    (MULTI, [1, 1, 1, 2, 2, 5, 1]),
    (FEED_FORWARD, [1, 1, 1]),
    (PAIR, [0]),
])
def test_snn_weights(spark, pairs, weights):
    got = {(r.src, r.dst): r.weight for r in snn_weights(edges_df(spark, pairs)).collect()}
    assert [got[p] for p in pairs] == weights


def test_simplify_multi(spark):
    g = simplify_graph(graph(spark, MULTI))
    assert sorted(r.id for r in g.vertices.collect()) == [1, 2, 3]
    assert sorted((r.src, r.dst) for r in g.edges.collect()) == sorted(p for p in MULTI if p != (3, 4))


def test_simplify_feed_forward_and_pair(spark):
    ff = simplify_graph(graph(spark, FEED_FORWARD))
    assert [r.id for r in ff.vertices.collect()] == [2]
    assert ff.edges.count() == 0
    pair = simplify_graph(graph(spark, PAIR))
    assert pair.vertices.count() == 0 and pair.edges.count() == 0


@pytest.mark.parametrize("pairs, expected", [
    (BRIDGE, ["3/4", "5/6", "2/3", "5/9", "5/6", "3/4", "2/3"]),
    (MULTI, ["3/4", "3/4", "3/4", "4/5", "7/10", "19/25", "2/5"]),
    (FEED_FORWARD, ["1/2", "0", "1/2"]),
])
def test_directed_weights(spark, pairs, expected):
    got = {(r.src, r.dst): r.weight for r in directed_edge_weights(edges_df(spark, pairs)).collect()}
    for pair, value in zip(pairs, expected):
        assert got[pair] == pytest.approx(float(Fraction(value)), abs=1e-12)


def test_neighbor_ids_multi(spark):
    got = {r.id: r.neighbors for r in neighbor_ids(edges_df(spark, MULTI)).collect()}
    assert got == {1: [2, 2, 2, 3], 2: [1, 1, 1, 3], 3: [1, 2, 3, 3, 4], 4: [3]}
    out = {r.id: r.neighbors for r in neighbor_ids(edges_df(spark, MULTI), "out").collect()}
    assert out[4] == [] and out[3] == [1, 3, 4]


@pytest.mark.parametrize("pairs, steps", [
    (BRIDGE, [[2, 1, 1, 3, 4, 4], [1, 1, 1, 4, 3, 3], [1, 1, 1, 3, 3, 3]]),
    (MULTI, [[2, 1, 3, 3], [1, 2, 3, 3], [2, 1, 3, 3]]),
    (FEED_FORWARD, [[2, 1, 1], [1, 1, 1], [1, 1, 1]]),
    (PAIR, [[2, 1], [1, 2], [2, 1]]),
])
def test_synchronous_steps(spark, pairs, steps):
    g = graph(spark, pairs)
    snaps = lpa_pregel_snapshots(g, 3)
    for k, expected in enumerate(steps, start=1):
        got = [r.label for r in snaps.where(F.col("step") == k).orderBy("id").collect()]
        assert got == expected
    assert [r.label for r in lpa_pregel(g, 3).orderBy("id").collect()] == steps[-1]


def labels_df(spark, mapping):
    return spark.createDataFrame(list(mapping.items()), "id bigint, label bigint")


def test_community_counts(spark):
    g = graph(spark, BRIDGE)
    lab = labels_df(spark, {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4})
    q = {r.label: r for r in metrics.community_quality(metrics.community_edge_counts(g.edges, lab)).collect()}
    assert (q[1].internal, q[1].total_out, q[1].density, q[1].separability) == (3, 4, 1.0, 3.0)
    assert (q[4].internal, q[4].total_out, q[4].density, q[4].separability) == (3, 3, 1.0, 0.0)
    m = graph(spark, MULTI)
    lab = labels_df(spark, {1: 1, 2: 1, 3: 1, 4: 4})
    q = {r.label: r for r in metrics.community_quality(metrics.community_edge_counts(m.edges, lab)).collect()}
    assert (q[1].internal, q[1].total_out) == (5, 7)
    assert q[1].density == pytest.approx(5 / 3) and q[1].separability == pytest.approx(5 / 2)
    assert (q[4].internal, q[4].total_out, q[4].density, q[4].separability) == (0, 0, 0.0, 0.0)


@pytest.mark.parametrize("pairs, labels, directed, ordered", [
    (BRIDGE, {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}, 18 / 49, 22 / 49),
    (MULTI, {1: 1, 2: 1, 3: 1, 4: 4}, 0.0, 2 / 49),
])
def test_modularity_forms(spark, pairs, labels, directed, ordered):
    g = graph(spark, pairs)
    lab = labels_df(spark, labels)
    assert metrics.modularity(g.edges, lab).first().modularity == pytest.approx(directed, abs=1e-12)
    assert metrics.modularity_ordered_pairs(g.edges, lab).first().modularity == pytest.approx(ordered, abs=1e-12)


def test_single_community_has_zero_modularity(spark):
    g = graph(spark, BRIDGE + MULTI)
    lab = endpoint_ids(g.edges).select("id", F.lit(7).cast("bigint").alias("label"))
    assert metrics.modularity(g.edges, lab).first().modularity == pytest.approx(0.0, abs=1e-12)


def test_empty_graph_metrics_are_null(spark):
    g = graph(spark, [])
    lab = labels_df(spark, {})
    assert metrics.modularity(g.edges, lab).first().modularity is None
    stats = metrics.metric_statistics(spark.createDataFrame([], "v double"), "v").first()
    assert stats == (None, None, None, None)


def test_statistics_even_count(spark):
    values = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "v double")
    assert tuple(metrics.metric_statistics(values, "v").first()) == (9.0, 1.0, 4.0, 3.0)
    odd = spark.createDataFrame([(5.0,), (1.0,), (5.0,)], "v double")
    assert metrics.metric_statistics(odd, "v").first().median == 5.0


def test_build_graph_names(spark):
    names = spark.createDataFrame([(1, "alice"), (9, "zed")], "id bigint, name string")
    g = build_graph(edges_df(spark, [(1, 2)]), names)
    assert rows(g.vertices, "id", "name") == [(1, "alice"), (2, "Default")]


def test_seeded_hash_value(spark):
    got = spark.range(1).select(seeded_hash("tie", 1, 7, 3).alias("h")).first().h
    assert got == 933448042673944026


def test_with_labels_defaults_to_id(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "id bigint")
    lab = with_labels(vertices, labels_df(spark, {2: 5, 9: 9}))
    assert rows(lab, "id", "label") == [(1, 1), (2, 5)]
