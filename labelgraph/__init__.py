"""labelgraph: community detection by label propagation on Spark DataFrames.

A graph is a pair of DataFrames (``Graph.vertices``, ``Graph.edges``). The
operators build graphs from tables or CSV exports, weight and thin edges by
shared neighbours, detect disjoint or overlapping communities, score them and
export the results. See the README for the full list.
"""

from labelgraph.graph import Graph, build_graph

__all__ = ["Graph", "build_graph"]
