"""Votes moved as lists: the same draws and ties as Spark's expressions, and bounded lists for hubs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelgraph.functions.hashing import seeded_hash, seeded_hashes
from labelgraph.graph import Graph, build_graph
from labelgraph.operators.neighbors import adjacency
from labelgraph.operators.skew import SkewPolicy
from labelgraph.operators.vote_lists import dealt, neighbour_lists, unpacked
from labelgraph.plans import propagation
from labelgraph.plans.propagation import graph_hot_ids
from small_tables import edges_df, rows


@pytest.mark.parametrize("largest", [10**3, 2**62])
def test_array_hashes_equal_the_column_form(spark, largest):
    """Short texts are digested together, long ones one by one."""
    draw = np.random.default_rng(3)
    a, b = draw.integers(-largest, largest, (2, 9000))
    table = spark.createDataFrame(zip(a.tolist(), b.tolist()), "a bigint, b bigint")
    expected = [row[0] for row in table.select(seeded_hash("tie", 7, F.col("a"), F.col("b"), F.col("a"))).collect()]
    assert seeded_hashes("tie", 7, a, b, a).tolist() == expected
    assert seeded_hashes("tie", 1, np.array([7]), np.array([3])).tolist() == [933448042673944026]


def test_a_speaker_is_joined_once_for_all_its_listeners(spark):
    """Vertex 0 has 60 neighbours: one list without hubs, several short ones as a hub."""
    edges = edges_df(spark, [(0, x) for x in range(1, 61)])
    for policy, lists_of_0 in ((None, 1), (SkewPolicy(max_hot=8, min_hot_degree=20), 3)):
        lists = neighbour_lists(adjacency(edges), "mult", lambda c: F.lit(0), graph_hot_ids(edges, policy))
        assert lists.rows.where("nbr = 0").count() == lists_of_0
        assert lists.rows.agg(F.sum(F.size("ids"))).first()[0] == 120
        lists.release()


def test_votes_for_a_hub_are_totalled_where_they_are_cast():
    ids, labels, scores = np.full(1000, 5), np.arange(1000) % 2, np.ones(1000, np.int64)
    cast = dealt((ids, labels, scores), 8, True)
    assert sorted(np.concatenate(unpacked([cast])[1:]).tolist()) == [0, 1, 500, 500]
    assert sum(len(value) for value in dealt((ids, labels, scores), 8, False)["ids"].to_pylist()) == 8000


@pytest.mark.parametrize("policy", [None, SkewPolicy(max_hot=50, min_hot_degree=4)])
def test_labels_are_joined_to_lists_and_lone_vertices_keep_theirs(spark, policy, monkeypatch):
    """Two triangles and vertex 9 without neighbours, which no list mentions."""
    graph = build_graph(edges_df(spark, [(1, 2), (2, 3), (3, 1), (5, 6), (6, 7), (7, 5)]))
    vertices = graph.vertices.select("id").union(spark.range(9, 10))
    updates = []
    listen = propagation.heard_labels
    monkeypatch.setattr(propagation, "heard_labels", lambda *given: updates.append(1) or listen(*given))
    labels = propagation.lpa_pregel(Graph(vertices, graph.edges), 2, policy)
    assert rows(labels, "id", "label") == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (7, 5), (9, 9)]
    assert len(updates) == 2
