"""CSV line parsing, GEXF export and the report folder."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from small_tables import edges_df
from labelgraph.graph import Graph, build_graph
from labelgraph.plans.report import REPORT_SCHEMA, validate_configs, parameter_sweep
from labelgraph.sources.csv_exports import (parse_edge_lines, parse_vertex_lines, read_edge_csv,
                                            read_vertex_csv, split_edge_lines)
from labelgraph.sources.gexf import export_gexf
from labelgraph.sources.report_csv import append_report


def lines_df(spark, lines, file="f.csv"):
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)],
                                 "file string, line_no bigint, line string")


def test_edge_lines(spark):
    df = lines_df(spark, ["id_1,id_2", "1,2", " 3 , 4 ", "", "5,6,7,note", "8,9,", "10,11\r"])
    assert sorted(tuple(r) for r in parse_edge_lines(df).collect()) == [(1, 2), (3, 4), (5, 6), (8, 9), (10, 11)]


def test_edge_lines_fail_on_bad_id(spark):
    df = lines_df(spark, ["id_1,id_2", "1,x"])
    with pytest.raises(Exception, match="non-integer"):
        parse_edge_lines(df).collect()
    good, bad = split_edge_lines(df)
    assert good.count() == 0 and [r.line for r in bad.collect()] == ["1,x"]


def test_vertex_lines_quoting(spark):
    df = lines_df(spark, ["id,name,kind", '1,"a, b",user', '2,"x""q""y",org', "3,,user",
                          ' 4 ," sp ",', "5", "6,plain", ""])
    got = sorted(tuple(r) for r in parse_vertex_lines(df).collect())
    assert got == [(1, "a, b"), (2, 'x"q"y'), (3, None), (4, " sp "), (5, None), (6, "plain")]


def test_csv_files(spark, scratch):
    vpath = os.path.join(scratch, "v.csv")
    epath = os.path.join(scratch, "e.csv")
    with open(vpath, "w") as f:
        f.write("id,name,extra\n1,ann,x\n2,bob,y\n")
    with open(epath, "w") as f:
        f.write("a,b\n1,2\n2,3\n1,2\n")
    assert sorted(tuple(r) for r in read_vertex_csv(spark, vpath).collect()) == [(1, "ann"), (2, "bob")]
    assert read_edge_csv(spark, epath).count() == 3


def test_gexf_document(spark, scratch):
    names = spark.createDataFrame([(1, 'a<&"b'), (2, "tab\there")], "id bigint, name string")
    g = build_graph(edges_df(spark, [(2, 1), (1, 2), (1, 2), (3, 3)]), names)
    out = os.path.join(scratch, "graph")
    lines = export_gexf(g, out)
    seqs = [r.seq for r in lines.orderBy("seq").collect()]
    assert seqs == list(range(1, len(seqs) + 1))
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert 'label="a&lt;&amp;&quot;b"' in text
    root = ET.fromstring(text.encode("utf-8"))
    ns = {"g": "http://www.gexf.net/1.3draft"}
    nodes = [(n.get("id"), n.get("label")) for n in root.iter("{http://www.gexf.net/1.3draft}node")]
    assert nodes == [("1", 'a<&"b'), ("2", "tab\there"), ("3", "Default")]
    edges = [(e.get("source"), e.get("target")) for e in root.iter("{http://www.gexf.net/1.3draft}edge")]
    assert edges == [("1", "2"), ("1", "2"), ("2", "1"), ("3", "3")]
    assert root.find("g:graph", ns).get("defaultedgetype") == "directed"


def test_report_append_keeps_lines(spark, scratch):
    row = spark.createDataFrame(
        [("LPA_pregel", 5, False, 1.5, 0.0, 0.25, 0.1, 1.0, 0.0, 0.5, 0.0, 0.0199, 12, None)], REPORT_SCHEMA)
    folder = os.path.join(scratch, "results")
    first = [r.line for r in append_report(row, folder).collect()]
    both = [r.line for r in append_report(row, folder).collect()]
    assert len(first) == 1 and both == first * 2
    fields = first[0].split(",")
    assert len(fields) == 14 and fields[2] == "false" and fields[13] == "X"
    assert float(fields[11]) == pytest.approx(0.0199, rel=1e-9)


def test_config_validation_and_refusal(spark):
    configs = spark.createDataFrame(
        [(1, "LPA", 5, False, None, True, True), (2, "lpa", 5, False, None, True, True),
         (3, "SLPA", 0, False, 0.1, False, True), (4, "SLPA", 5, False, 2.0, False, True),
         (5, "SLPA", 5, False, 0.1, True, True)],
        "config_id bigint, algorithm string, steps int, simplify boolean, r double, metrics boolean, communities boolean")
    got = {r.config_id: r.valid for r in validate_configs(configs).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}
    g = build_graph(edges_df(spark, [(1, 2)]))
    with pytest.raises(ValueError, match="cannot run"):
        parameter_sweep(g, configs)
