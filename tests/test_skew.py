"""Hubs and much-repeated edges: the work is split, and the results stay the same."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labelgraph.operators.copies import often_repeated, repeat_copies
from labelgraph.operators.neighbors import adjacency, weighted_adjacency
from labelgraph.operators.running import exclusive_running_sum
from labelgraph.operators.skew import SkewPolicy
from labelgraph.operators.snn import expand_neighbours, neighbour_pairs, snn_weights, triangle_weights
from labelgraph.operators.weights import directed_edge_weights, fixed_point_weights
from labelgraph.plans.propagation import degrees_and_hubs
from small_tables import edges_df, rows


@pytest.mark.parametrize("piece", [1, 3, 1000])
def test_copies_are_repeated_and_numbered(spark, piece):
    counted = spark.createDataFrame([(1, 2, 7), (2, 1, 1), (3, 3, 3)], "src bigint, dst bigint, copies bigint")
    got = rows(repeat_copies(counted, number="k", copies_per_piece=piece), "src", "dst", "k")
    assert got == [(1, 2, k) for k in range(1, 8)] + [(2, 1, 1)] + [(3, 3, k) for k in range(1, 4)]


def test_repeated_pair_is_spread_over_tasks(spark):
    counted = spark.createDataFrame([(1, 2, 1000)], "src bigint, dst bigint, copies bigint")
    per_task = (repeat_copies(counted, copies_per_piece=10).groupBy(F.spark_partition_id()).count()
                .agg(F.count("*"), F.max("count"), F.sum("count")).first())
    assert per_task[0] == 4 and per_task[1] < 500 and per_task[2] == 1000


def test_neighbour_expansion_is_cut_to_the_target(spark):
    """Two hubs of 60 neighbours, each the smaller endpoint of many pairs."""
    adj = adjacency(edges_df(spark, [(hub, x) for hub in (1, 2) for x in range(100, 160)]))
    pairs = [(1, large) for large in range(1000, 1050)] + [(2, 1000)]
    oriented = edges_df(spark, pairs).select("src", "dst", F.col("src").alias("small"), F.col("dst").alias("large"))
    whole = expand_neighbours(adj, oriented, target=10**6)
    cut = expand_neighbours(adj, oriented, target=500)
    assert rows(whole, "src", "dst", "x") == rows(cut, "src", "dst", "x")
    assert cut.count() == 60 * 51
    largest = cut.groupBy("small", "part").count().agg(F.max("count")).first()[0]
    assert largest <= 3 * 500  # a hash cuts the parts, so they are not all equal
    assert whole.groupBy("small", "part").count().agg(F.max("count")).first()[0] == 3000


def test_triangles_are_listed_from_their_smallest_vertex(spark):
    """A hub with 300 neighbours, each also linked to the next one: 300 triangles and few other links."""
    ring = [(x, x % 300 + 1) for x in range(1, 301)]
    pairs = neighbour_pairs(edges_df(spark, ring + [(0, x) for x in range(1, 301)]))
    later = pairs.select(F.when(F.col("lo_first"), F.col("lo")).otherwise(F.col("hi")).alias("small"))
    assert later.groupBy("small").count().agg(F.max("count")).first()[0] <= 3
    assert pairs.join(triangle_weights(pairs), ["lo", "hi"]).groupBy("weight").count().orderBy("weight").collect() == [
        (1, 300), (2, 300)]


@pytest.mark.parametrize("policy", [None, SkewPolicy(max_hot=50, min_hot_degree=4)])
def test_weights_are_multiset_intersections(spark, policy):
    """Repeated, reciprocal and self edges, against a plain count over the neighbour lists."""
    draw = random.Random(5)
    edges = [(draw.randrange(12) ** 2 // 9, draw.randrange(14)) for _ in range(90)]
    near = defaultdict(Counter)
    for u, w in edges:
        near[u][w] += 1
        near[w][u] += 1
    table = edges_df(spark, edges)
    deg, hot = degrees_and_hubs(table, policy)
    assert rows(snn_weights(table, hot, deg), "src", "dst", "weight") == sorted(
        (u, w, (near[u] & near[w]).total()) for u, w in edges)


def test_few_copies_are_repeated_without_a_shuffle(spark):
    counted = spark.createDataFrame([(1, 2, 7), (2, 1, 1)], "src bigint, dst bigint, copies bigint")
    assert not often_repeated(counted) and often_repeated(counted, copies_per_piece=6) and often_repeated(counted, usual=3)
    repeated = repeat_copies(counted, spread=False)
    assert rows(repeated, "src", "dst") == [(1, 2)] * 7 + [(2, 1)]
    assert "Exchange" not in repeated._jdf.queryExecution().toString()


def test_weighted_adjacency_counts_every_copy(spark):
    """Edge 1->2 three times and 2->3 once: out(1)=3, in(2)=3, deg(1)=3, deg(2)=4."""
    edges = edges_df(spark, [(1, 2)] * 3 + [(2, 3)])
    assert rows(directed_edge_weights(edges), "src", "dst", "weight") == [(1, 2, 0.25)] * 3 + [(2, 3, 0.75)]
    assert rows(weighted_adjacency(fixed_point_weights(edges)), "id", "nbr", "mult", "w") == [
        (1, 2, 3, 750_000_000), (2, 1, 3, 750_000_000), (2, 3, 1, 750_000_000), (3, 2, 1, 750_000_000)]


@pytest.mark.parametrize("ranges", [None, 1, 5, 40])
def test_running_sums_do_not_depend_on_the_ranges(spark, ranges):
    values = [(g, x, (x * 7 + g) % 11) for g, size in ((1, 200), (2, 3), (3, 1)) for x in range(size)]
    df = spark.createDataFrame(values, "g bigint, x bigint, v bigint").repartition(6)
    expected = sorted((g, x, sum(v for h, y, v in values if h == g and y < x)) for g, x, _ in values)
    assert rows(exclusive_running_sum(df, ["g"], "x", "v", "before", ranges), "g", "x", "before") == expected


def test_running_sum_of_no_rows_is_empty(spark):
    empty = spark.createDataFrame([], "x bigint, v bigint")
    assert exclusive_running_sum(empty, [], "x", "v", "before").collect() == []
