"""Greedy string tiling against a naive version, and texts that repeat themselves."""

from __future__ import annotations

import random

import numpy as np
import pytest
from labelgraph.llm.decontamination import drop_leaked, find_leaks, tile, tile_in_turn


def naive_tiles(doc, item, width):
    """Mark the longest free match, again and again; ties go to the first in the item, then in the document."""
    doc_free, item_free, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and item_free[i + n] and doc_free[d + n]:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < width:
            return tiles
        tiles.append((n, d, i))
        item_free[i:i + n] = doc_free[d:d + n] = [False] * n


def positions(doc, item, width):
    runs = {}
    for side, words in enumerate((doc, item)):
        for at in range(len(words) - width + 1):
            runs.setdefault(tuple(words[at:at + width]), ([], []))[side].append(at)
    return [tuple(map(np.array, pair)) for pair in runs.values() if all(pair)]


def test_tilings_equal_a_naive_one():
    rng = random.Random(7)
    for _ in range(400):
        width, kinds = rng.choice([1, 2, 3]), rng.choice([1, 2, 4])
        doc, item = ([rng.randrange(kinds) for _ in range(rng.randrange(1, n))] for n in (30, 14))
        if shared := positions(doc, item, width):
            pairs = [(d, i) for own, others in shared for d in own for i in others]
            expected = naive_tiles(doc, item, width)
            assert tile(*map(np.array, zip(*pairs)), width) == expected
            assert tile_in_turn(*map(list, zip(*shared)), width) == expected


def test_a_long_text_of_one_word(spark):
    benchmark = spark.createDataFrame([(1, "na " * 200), (2, "one two three four five six")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "na " * 100_000), (2, "na na na"), (3, "na " * 150)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["coverage"], r["longest"]) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 1.0, 200), (3, 1, 0.75, 150)}


@pytest.mark.parametrize("item, kept", [("alpha", [1, 2, None]), ("alpha beta gamma delta epsilon", [2, None])])
def test_no_row_is_dropped_for_a_short_item(spark, item, kept):
    docs = spark.createDataFrame([(1, "Alpha beta, gamma delta epsilon."), (2, "alpha"), (None, "alpha beta gamma delta epsilon")],
                                 "doc_id bigint, text string")
    left = drop_leaked(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert sorted((r["doc_id"] for r in left.collect()), key=str) == sorted(kept, key=str)
