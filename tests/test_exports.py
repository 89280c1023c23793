"""Jobs that start from exported CSV lines."""

from __future__ import annotations

import pytest

from small_tables import rows
from labelgraph.jobs.follower import graph_from_exports
from labelgraph.sources.csv_exports import parse_edge_lines

EDGES = ["id_1,id_2", '"1","2"', ' 2 , "3"\r', "", '"3",1,"extra, field"', "1,2,", "7,7"]
VERTICES = ["id,name,kind", '1,"b, ""B""",user', "1,a,", "2,,", '"3"," c "', "9,nobody,", "7,seven"]


def write_exports(spark, folder, edges=EDGES, vertices=VERTICES):
    for name, lines in (("edge_lines", edges), ("vertex_lines", vertices)):
        spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 1)],
                              "file string, line_no bigint, line string").write.parquet(f"{folder}/{name}.parquet")


def test_quoted_ids_and_names(spark, scratch):
    write_exports(spark, scratch)
    assert rows(graph_from_exports(spark, scratch, f"{scratch}/edges"), "id", "name") == [
        (1, "a"), (2, "Default"), (3, " c "), (7, "seven")]
    assert rows(spark.read.parquet(f"{scratch}/edges"), "src", "dst", "weight") == [
        (1, 2, 1), (1, 2, 1), (2, 3, 1), (3, 1, 1), (7, 7, 1)]


@pytest.mark.parametrize("line", ['"x",2', "1", '1,"2.5"', ",2"])
def test_faulty_ids_stop_the_job(spark, line):
    lines = spark.createDataFrame([("f.csv", 2, line)], "file string, line_no bigint, line string")
    with pytest.raises(Exception, match="f.csv:2"):
        parse_edge_lines(lines, quoted=True).collect()
