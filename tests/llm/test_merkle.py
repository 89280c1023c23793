"""Manifests of hash trees against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from labelgraph.llm.merkle import folded_root, merkle_manifest, row_digest
from pyspark.sql import functions as F


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def plain_leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 64, 65, 1, 17], [0, 250, 5]])
def test_roots_and_proofs(spark, sizes):
    parts = [None, "", "a", "é", "\U0001f642"]  # in ascending order
    rows = [(i, parts[p], f"text {i}") for p, n in enumerate(sizes) for i in range(1000 * p, 1000 * p + n)]
    docs = spark.createDataFrame(rows, "id bigint, part string, text string").repartition(5)
    docs = docs.selectExpr("*", "1 as leaf", "2 as tree", "text as block")
    # Blocks of 4 leaves and groups of 4 blocks, so that large parts take several exchanges.
    found = merkle_manifest(docs, F.col("part"), "id", row_digest(F.col("id"), F.col("text")), carry=("part", "text"),
                            block_levels=2, exchange_levels=2)
    found = found.withColumns({"folded": folded_root(F.col("leaf"), F.col("proof")),
                               "other": folded_root(row_digest(F.col("id") + 1, F.col("text")), F.col("proof"))}).collect()
    subroots = {p: plain_root([plain_leaf(i, t) for i, own, t in rows if own == p]) for p in dict.fromkeys(r[1] for r in rows)}
    root = plain_root(list(subroots.values()))
    assert sorted(r["id"] for r in found) == [r[0] for r in rows]
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"]) == (plain_leaf(r["id"], r["text"]), subroots[r["part"]], root)
        assert r["folded"] == root != r["other"]


def test_null_and_repeated_rows(spark):
    rows = [(None, "b"), (None, None), (1, "x"), (1, "x"), (1, "a"), (2, "")]
    docs = spark.createDataFrame(rows, "id bigint, text string")
    found = merkle_manifest(docs, F.lit(None), "id", row_digest(F.col("id"), F.col("text")), carry=("text",)).collect()
    in_order = sorted((i is not None, i or 0, plain_leaf(i, t)) for i, t in rows)
    assert len(found) == len(rows) and {r["root"] for r in found} == {plain_root([leaf for *_, leaf in in_order])}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "id bigint, text string")
    assert merkle_manifest(docs, F.lit("a"), "id", row_digest(F.col("text"))).count() == 0
