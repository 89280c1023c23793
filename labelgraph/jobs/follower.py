"""Jobs on the follower graph: building it, its neighbourhoods and weights.

The follower graph has one edge src->dst per follows row (repeats and
self-follows kept) and one vertex per id that follows or is followed, named
after its account (``"Default"`` when it has none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.graph import Graph, build_graph, smallest_names, unit_edges
from labelgraph.operators.neighbors import degrees, neighbor_ids
from labelgraph.operators.snn import simplify_graph, snn_prune, snn_weights, zero_weight_share
from labelgraph.operators.weights import directed_edge_weights
from labelgraph.plans.propagation import degrees_and_hubs, graph_hot_ids
from labelgraph.session import materialize, new_scratch_folder
from labelgraph.sources.csv_exports import parse_edge_lines, parse_vertex_lines
from labelgraph.sources.gexf import export_gexf
from labelgraph.sources.tables import follow_pairs, follower_graph, table, vertex_names


def edges_only(spark: SparkSession, folder: str) -> Graph:
    """The follower graph without account names (for jobs that need none)."""
    return follower_graph(spark, folder, with_names=False)


def vertex_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean account directory: one name per account id."""
    return vertex_names(table(spark, folder, "accounts"))


def build_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices of the follower graph with account names."""
    return follower_graph(spark, folder).vertices


def build_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the follower graph, weight 1, every follows row kept."""
    return edges_only(spark, folder).edges


def degree_table(spark: SparkSession, folder: str) -> DataFrame:
    """In-, out- and total degree of every vertex."""
    return degrees(follow_pairs(spark, folder))


def neighbours_either(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's sorted neighbour list in either direction, repeats kept."""
    return neighbor_ids(follow_pairs(spark, folder), "either")


def neighbours_out(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's sorted list of accounts it follows."""
    return neighbor_ids(follow_pairs(spark, folder), "out")


def neighbours_in(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's sorted list of followers."""
    return neighbor_ids(follow_pairs(spark, folder), "in")


def shared_neighbour_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge weighted by its endpoints' shared-neighbour count."""
    g = edges_only(spark, folder)
    deg, hot = degrees_and_hubs(g.edges)
    return snn_weights(g.edges, hot, deg)


def pruned_edges(spark: SparkSession, folder: str, vertex_folder: str | None = None) -> DataFrame:
    """Edges with a non-zero shared-neighbour weight; the full vertex table is
    written alongside to ``vertex_folder`` (a scratch folder by default)."""
    g = follower_graph(spark, folder)
    deg, hot = degrees_and_hubs(g.edges)
    pruned = snn_prune(g, hot, deg)
    pruned.vertices.write.mode("overwrite").parquet(
        vertex_folder or new_scratch_folder(spark, "pruned-vertices"))
    return pruned.edges


def simplified_edges(spark: SparkSession, folder: str, keep: str = "both",
                     vertex_folder: str | None = None) -> DataFrame:
    """Edges of the simplified graph; its named vertex table is written to
    ``vertex_folder`` (a scratch folder by default)."""
    g = follower_graph(spark, folder)
    deg, hot = degrees_and_hubs(g.edges)
    simple = simplify_graph(g, keep, hot, deg)
    simple.vertices.write.mode("overwrite").parquet(
        vertex_folder or new_scratch_folder(spark, f"simplified-vertices-{keep}"))
    return simple.edges


def simplified_edges_any(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`simplified_edges`, keeping every vertex with an incident edge."""
    return simplified_edges(spark, folder, "any")


def simplified_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Named vertices of the simplified graph: those with an in- and an out-edge."""
    g = follower_graph(spark, folder)
    deg, hot = degrees_and_hubs(g.edges)
    return simplify_graph(g, "both", hot, deg).vertices


def directed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Directed propagation weight of every edge copy."""
    g = edges_only(spark, folder)
    return directed_edge_weights(g.edges, graph_hot_ids(g.edges))


def vertex_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, name)`` parsed from the exported vertex CSV lines."""
    return parse_vertex_lines(table(spark, folder, "vertex_lines"))


def edge_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` parsed from the exported edge CSV lines."""
    return parse_edge_lines(table(spark, folder, "edge_lines"))


def graph_from_exports(spark: SparkSession, folder: str, edge_folder: str | None = None) -> DataFrame:
    """Vertex table built from exported vertex and edge lines.

    The edge table ``(src, dst, weight)`` is written to ``edge_folder`` (a
    scratch folder by default). Names come from the vertex lines: the
    smallest non-null parsed name per id, else ``"Default"``.
    """
    return exported_graph(spark, folder, edge_folder).vertices


def exported_graph(spark: SparkSession, folder: str, edge_folder: str | None = None) -> Graph:
    """The graph of exported vertex and edge lines; the lines are parsed once and the edges written."""
    edges = unit_edges(parse_edge_lines(table(spark, folder, "edge_lines"), quoted=True))
    edges = materialize(edges, edge_folder or new_scratch_folder(spark, "export-edges"))
    return build_graph(edges, smallest_names(parse_vertex_lines(table(spark, folder, "vertex_lines"))))


def gexf_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the follower graph as GEXF (names as labels); return its lines."""
    g = follower_graph(spark, folder)
    return export_gexf(g, out_path or new_scratch_folder(spark, "gexf"))


def gexf_team_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the follower graph as GEXF, each node labelled by its team community."""
    from labelgraph.operators.labels import team_labels
    g = edges_only(spark, folder)
    labelled = team_labels(g.vertices, table(spark, folder, "teams"))
    return export_gexf(Graph(labelled, g.edges), out_path or new_scratch_folder(spark, "gexf-teams"),
                       label_col="label")


def snn_zero_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of follow edges whose endpoints share no neighbour."""
    g = edges_only(spark, folder)
    deg, hot = degrees_and_hubs(g.edges)
    return zero_weight_share(g.edges, hot, deg)
