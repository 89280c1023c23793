"""Hot-key handling for joins against per-vertex tables.

Follower graphs have hubs: one account can hold a large share of all edges.
A shuffle join on the hub's id would send all of those rows to one task. We
salt such joins: a row of the big side whose key is *hot* gets a salt in
``[0, salts(key))`` from a hash of the row, the per-vertex table is repeated
once per salt for hot keys (once for cold keys), and the join runs on
``(key, salt)``. A hot key's rows are spread over ``salts(key)`` tasks, the
big side is read once, and nothing is collected.

A vertex is hot when its undirected degree is at least
``T = max(min_hot_degree, ceil(2E / max_hot))``; it gets
``ceil(degree / T)`` salts, so each salted piece holds about T rows. Because
the degrees sum to 2E, at most ``max_hot`` vertices are hot and the repeated
table rows number at most ``2E / T + max_hot``: the hot-key table that is
broadcast has at most ``max_hot`` rows for any input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SkewPolicy:
    """Limits that decide which vertices are treated as hot keys.

    ``max_hot`` bounds the number of hot vertices, and so the number of rows
    any broadcast of per-vertex data can hold. ``min_hot_degree`` keeps small
    graphs from treating ordinary vertices as hot.
    """

    max_hot: int = 1 << 20
    min_hot_degree: int = 10_000


DEFAULT_POLICY = SkewPolicy()


def hot_vertices(degrees: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Hot vertices ``(id, salts)`` by their ``degree``.

    ``degrees`` must hold one row per vertex with its undirected degree, so
    that the degrees sum to twice the edge count.
    """
    total = degrees.agg(F.sum("degree").alias("_twice_edges"))
    threshold = F.greatest(
        F.lit(policy.min_hot_degree).cast("bigint"),
        F.ceil(F.col("_twice_edges") / F.lit(float(policy.max_hot))).cast("bigint"),
    )
    return (degrees.crossJoin(total)
            .where(F.col("degree") >= threshold)
            .select("id", F.ceil(F.col("degree") / threshold).cast("int").alias("salts")))


def lookup_join(big: DataFrame, key: str, table: DataFrame, table_key: str,
                hot: DataFrame | None, how: str = "inner") -> DataFrame:
    """Join ``big`` on ``key`` to ``table``, the side with few rows per ``table_key``.

    With ``hot`` given (``id, salts`` from :func:`hot_vertices`), the join is
    salted so that no hot key lands in a single task: each ``big`` row takes
    one salt and each ``table`` row is repeated once per salt of its key, so
    every pair of matching rows meets exactly once. ``how`` is ``"inner"`` or
    ``"left"``. The key column keeps the name ``key`` in the output.
    """
    renamed = table if table_key == key else table.withColumnRenamed(table_key, key)
    if hot is None:
        return big.join(renamed, key, how)
    salts = F.broadcast(hot.select(F.col("id").alias(key), F.col("salts").alias("_salts")))
    spread = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = (big.join(salts, key, "left")
                  .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                              .otherwise(F.pmod(spread, F.col("_salts")).cast("int")))
                  .drop("_salts"))
    table_salted = (renamed.join(salts, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1))))
                    .drop("_salts"))
    return big_salted.join(table_salted, [key, "_salt"], how).drop("_salt")
