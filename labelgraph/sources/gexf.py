"""GEXF export as a distributed text sink.

The document is a static, directed GEXF 1.3draft graph: one ``<node id
label/>`` per vertex by ascending id and one ``<edge source target weight/>``
per edge copy by (source, target). Every line gets its position ``seq`` from
two-level running counts, the lines are range-sorted by ``seq`` and written as
text; the part files, taken in name order, concatenate to the document.
Nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.functions.xml import xml_attr
from labelgraph.graph import Graph
from labelgraph.operators.copies import repeat_copies
from labelgraph.operators.running import exclusive_running_sum

# The fixed framing lines of a GEXF 1.3draft document, in document order.
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
GEXF_OPEN = '<gexf xmlns="http://www.gexf.net/1.3draft" version="1.3">'
GRAPH_OPEN = '  <graph mode="static" defaultedgetype="directed">'
NODES_OPEN = "    <nodes>"
NODES_CLOSE = "    </nodes>"
EDGES_OPEN = "    <edges>"
EDGES_CLOSE = "    </edges>"
GRAPH_CLOSE = "  </graph>"
GEXF_CLOSE = "</gexf>"


def _fixed(spark, first_seq: int, lines: list[str]) -> DataFrame:
    rows = [(first_seq + i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, line string")


def gexf_lines(graph: Graph, label_col: str = "name") -> DataFrame:
    """``(seq, line)``: the document's lines, ``seq`` counting from 1.

    ``label_col`` names the vertex column used as node label (a name or a
    community label); it is written as text and escaped for XML. Node lines
    are numbered by a running count over ids, edge lines by one over sources
    and targets, so a source with very many edges is numbered by many tasks.
    Copies of one edge are expanded after numbering.
    """
    spark = graph.edges.sparkSession
    head = [XML_DECLARATION, GEXF_OPEN, GRAPH_OPEN, NODES_OPEN]
    label_text = F.col(label_col).cast("string")
    nodes = exclusive_running_sum(graph.vertices.select("id", label_text.alias("_label"),
                                                        F.lit(1).cast("bigint").alias("_one")),
                                  [], "id", "_one", "_before")
    node_lines = nodes.select(
        (F.col("_before") + len(head) + 1).cast("bigint").alias("seq"),
        F.concat(F.lit('      <node id="'), F.col("id").cast("string"), F.lit('" label="'),
                 xml_attr(F.coalesce("_label", F.lit(""))), F.lit('" />')).alias("line"))
    vertex_count = graph.vertices.agg(F.count(F.lit(1)).cast("bigint").alias("_v"))
    edges_start = F.lit(len(head) + 2) + F.col("_v")
    rows = graph.edges.groupBy("src", "dst", "weight").agg(F.count(F.lit(1)).alias("copies"))
    placed = exclusive_running_sum(rows, [], ["src", "dst", "weight"], "copies", "_before")
    numbered = repeat_copies(placed, number="_k").crossJoin(vertex_count)
    edge_lines = numbered.select(
        (edges_start + F.col("_before") + F.col("_k")).cast("bigint").alias("seq"),
        F.concat(F.lit('      <edge source="'), F.col("src").cast("string"),
                 F.lit('" target="'), F.col("dst").cast("string"),
                 F.lit('" weight="'), F.col("weight").cast("string"), F.lit('" />')).alias("line"))
    edge_count = graph.edges.agg(F.count(F.lit(1)).cast("bigint").alias("_e"))
    after_nodes = F.lit(len(head)) + F.col("_v")
    after_edges = after_nodes + F.lit(2) + F.col("_e")
    framing = [(after_nodes + 1, NODES_CLOSE), (after_nodes + 2, EDGES_OPEN),
               (after_edges + 1, EDGES_CLOSE), (after_edges + 2, GRAPH_CLOSE),
               (after_edges + 3, GEXF_CLOSE)]
    framing_lines = vertex_count.crossJoin(edge_count).select(F.explode(F.array(*[
        F.struct(seq.cast("bigint").alias("seq"), F.lit(line).alias("line")) for seq, line in framing
    ])).alias("_f")).select("_f.*")
    return (_fixed(spark, 1, head).unionByName(node_lines)
            .unionByName(edge_lines).unionByName(framing_lines))


def write_gexf(lines: DataFrame, path: str) -> None:
    """Write ``(seq, line)`` as text files that concatenate, in name order, to the document."""
    lines.repartitionByRange("seq").sortWithinPartitions("seq").select("line").write.mode("overwrite").text(path)


def export_gexf(graph: Graph, path: str, label_col: str = "name") -> DataFrame:
    """Write the graph as GEXF under ``path`` and return its numbered lines."""
    lines = gexf_lines(graph, label_col)
    write_gexf(lines, path)
    return lines
