"""Results that must hold for lopsided, tiny, huge or oddly stored input."""

from __future__ import annotations

from labelgraph.functions.numeric import decimal_text
from labelgraph.graph import Graph
from labelgraph.jobs import streams
from labelgraph.operators.snn import zero_weight_share
from labelgraph.plans.metrics import community_quality
from labelgraph.plans.propagation import lpa_pregel, lpa_pregel_resumable
from labelgraph.sources.csv_exports import split_edge_lines
from pyspark.sql import functions as F
from small_tables import edges_df, rows


def test_a_pair_with_half_of_all_copies_counts_with_all_of_them(spark):
    triangle = [(1, 2), (2, 3), (3, 1)]
    row = zero_weight_share(edges_df(spark, triangle + [(8, 9)] * 3)).first()
    assert (row["zero_share"], row["edges"]) == (0.5, 6)


def test_small_numbers_keep_their_digits(spark):
    values = [1.1102230246251565e-16, 0.1, 5.0, -2.5e-9, 123456789.25, None]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(decimal_text(F.col("v"))).collect()]
    assert [None if t is None else float(t) for t in texts] == values
    assert texts[2] == "5"


def test_density_of_a_community_too_large_for_64_bit_pairs(spark):
    counts = spark.createDataFrame([(1, 4_000_000_000, None, 8, 8)],
                                   "label bigint, n bigint, possible bigint, internal bigint, total_out bigint")
    assert 0 < community_quality(counts).first()["density"] < 1e-17


def test_ids_beyond_64_bits_are_set_aside(spark):
    # The lines are made up for the test.
    lines = spark.createDataFrame([("f", 1, "id_1,id_2"), ("f", 2, "1,2"), ("f", 3, "99999999999999999999,2")],
                                  "file string, line_no bigint, line string")
    good, bad = split_edge_lines(lines)
    assert rows(good, "src", "dst") == [(1, 2)]
    assert rows(bad, "line_no") == [(3,)]


def test_streams_read_folders_of_part_files_and_go_on_where_they_stopped(spark, scratch):
    follows = edges_df(spark, [(1, 2), (1, 3), (2, 3)]).withColumn("followed_at", F.current_timestamp())
    follows.repartition(2).write.parquet(f"{scratch}/tables/follows.parquet")
    spark.conf.set("labelgraph.state.dir", f"{scratch}/state")
    try:
        first = rows(streams.degrees_stream(spark, f"{scratch}/tables"), "id", "degree")
        follows.limit(1).write.mode("append").parquet(f"{scratch}/tables/follows.parquet")
        second = rows(streams.degrees_stream(spark, f"{scratch}/tables"), "id", "degree")
    finally:
        spark.conf.unset("labelgraph.state.dir")
    assert first == [(1, 2), (2, 2), (3, 2)]
    assert sum(n for _, n in second) == 8


def test_resuming_with_fewer_steps_than_are_saved(spark, scratch):
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 1), (4, 5), (3, 4)])
    graph = Graph(spark.range(1, 6).withColumn("name", F.lit("x")), edges)
    lpa_pregel_resumable(graph, 4, f"{scratch}/saved")
    assert rows(lpa_pregel_resumable(graph, 2, f"{scratch}/saved"), "id", "label") == rows(
        lpa_pregel(graph, 2), "id", "label")
