"""Connected components of very large graphs by alternating large-star and small-star steps.

Each step links neighbours to the smallest vertex around them, until every
component is a star around its smallest vertex. No step needs the neighbours of
a vertex together, only their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.llm.columns import attach
from labelgraph.session import materialize, new_scratch_folder


def _star(links: DataFrame) -> DataFrame:
    """Replace ``(at, other)`` links by ones from each ``other`` to the smallest vertex around ``at``."""
    least = links.groupBy("at").agg(F.least("at", F.min("other")).alias("least"), F.count("*").alias("n"))
    least = materialize(least, new_scratch_folder(links.sparkSession, "star-centres"))
    return attach(links, least, "at", "n")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``links(a, b)``: the smallest vertex that it can reach.

    Links may repeat or join a vertex to itself; those with a null are ignored.
    A vertex appears only if it has a link to another one.
    """
    spark = links.sparkSession
    save = lambda df: materialize(df, new_scratch_folder(spark, "links"))
    # ``high`` is always the larger vertex.
    links = save(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .distinct())
    state = None
    while True:
        both = links.select(F.col("high").alias("at"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("at"), F.col("high").alias("other")))
        # Large star: every larger neighbour of a vertex joins the smallest vertex around it.
        large = save(_star(both).where("other > at").select(F.col("other").alias("high"), F.col("least").alias("low"))
                     .distinct())
        # Small star: a vertex and its smaller neighbours join the smallest of them.
        stars = _star(large.select(F.col("high").alias("at"), F.col("low").alias("other")))
        links = save(stars.select(F.explode(F.array("at", "other")).alias("high"), F.col("least").alias("low"))
                     .where("high <> low").distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
