"""Jobs that must survive a stop: streaming queries and resumable propagation."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from small_tables import edges_df, rows
from labelgraph.graph import build_graph
from labelgraph.jobs import detection, streams
from labelgraph.plans.propagation import lpa_pregel, lpa_pregel_resumable
from labelgraph.session import list_children
from labelgraph.streaming.graph_streams import run_degrees, run_edge_lines, run_vertices

FOLLOWS = pa.schema([("src", pa.int64()), ("dst", pa.int64())])
LINES = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def _write(folder, name, rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
    pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(folder, name))


def test_running_degrees_resume(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], "src bigint, dst bigint").schema
    _write(source, "follows-0001.parquet", [(1, 2), (1, 2), (3, 3)], FOLLOWS)
    first = {r.id: tuple(r)[1:] for r in run_degrees(spark, source, out, ckpt, schema).collect()}
    assert first == {1: (0, 2, 2), 2: (2, 0, 2), 3: (1, 1, 2)}
    _write(source, "follows-0002.parquet", [(2, 1), (4, 1)], FOLLOWS)
    second = {r.id: tuple(r)[1:] for r in run_degrees(spark, source, out, ckpt, schema).collect()}
    assert second == {1: (2, 2, 4), 2: (2, 1, 3), 3: (1, 1, 2), 4: (0, 1, 1)}
    again = {r.id: tuple(r)[1:] for r in run_degrees(spark, source, out, ckpt, schema).collect()}
    assert again == second


def test_vertex_stream_writes_each_vertex_once(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], "src bigint, dst bigint").schema
    names = spark.createDataFrame([(1, "ann"), (2, None)], "id bigint, name string")
    _write(source, "follows-0001.parquet", [(1, 2), (2, 1)], FOLLOWS)
    run_vertices(spark, source, names, out, ckpt, schema)
    _write(source, "follows-0002.parquet", [(1, 3), (3, 3)], FOLLOWS)
    got = sorted(tuple(r) for r in run_vertices(spark, source, names, out, ckpt, schema).collect())
    assert got == [(1, "ann"), (2, "Default"), (3, "Default")]


def test_edge_line_stream_sets_aside_bad_lines(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    base = os.path.join(scratch, "out")
    schema = spark.createDataFrame([], "file string, line_no bigint, line string").schema
    _write(source, "edge_lines-0001.parquet",
           [("a.csv", 1, "id_1,id_2"), ("a.csv", 2, "1,2"), ("a.csv", 3, ""), ("a.csv", 4, "x,2")], LINES)
    run_edge_lines(spark, source, f"{base}/ok", f"{base}/bad", f"{base}/ckpt", schema)
    _write(source, "edge_lines-0002.parquet", [("a.csv", 5, " 3 , 4\r")], LINES)
    good = run_edge_lines(spark, source, f"{base}/ok", f"{base}/bad", f"{base}/ckpt", schema)
    assert sorted(tuple(r) for r in good.collect()) == [("a.csv", 2, 1, 2), ("a.csv", 5, 3, 4)]
    assert [r.line for r in spark.read.parquet(f"{base}/bad").collect()] == ["x,2"]


def test_resumed_propagation_equals_uninterrupted(spark, scratch):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (2, 5), (7, 7), (7, 1)]
    g = build_graph(edges_df(spark, pairs))
    state = os.path.join(scratch, "state")
    lpa_pregel_resumable(g, 3, state)
    assert any(n.startswith("step=000003") for n in list_children(spark, state))
    resumed = sorted(tuple(r) for r in lpa_pregel_resumable(g, 7, state).collect())
    assert resumed == sorted(tuple(r) for r in lpa_pregel(g, 7).collect())


@pytest.mark.parametrize("job, columns", [
    (detection.pregel_resumable, ["id", "label"]),
    (streams.degrees_stream, ["id", "degree"]),
    (streams.vertices_stream, ["id", "name"]),
    (streams.edge_lines_stream, ["src", "dst"]),
])
def test_state_of_one_table_never_reaches_another(spark, scratch, job, columns):
    for name, pairs in (("a", [(1, 2), (2, 3)]), ("b", [(5, 6)])):
        os.makedirs(os.path.join(scratch, name))
        _write(f"{scratch}/{name}", "follows.parquet", pairs, FOLLOWS)
        _write(f"{scratch}/{name}", "follows_old.parquet", [(70, 80)], FOLLOWS)  # another table
        _write(f"{scratch}/{name}", "edge_lines.parquet", [("f", i, f"{a},{b}") for i, (a, b) in enumerate(pairs, 2)], LINES)
        _write(f"{scratch}/{name}", "accounts.parquet", [], pa.schema([("account_id", pa.int64()), ("name", pa.string())]))
    run = lambda name: rows(job(spark, f"{scratch}/{name}"), *columns)
    expected = run("a"), run("b")
    spark.conf.set("labelgraph.state.dir", f"{scratch}/state")
    try:
        assert (run("a"), run("b")) == expected
        assert (run("a"), run("b")) == expected  # continues from what is saved
    finally:
        spark.conf.unset("labelgraph.state.dir")
