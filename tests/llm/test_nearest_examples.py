"""The nearest labelled examples against cosines worked out one pair at a time."""

from __future__ import annotations

import random
from collections import Counter
from math import log, sqrt

import pytest
from labelgraph.llm.toxicity import WIDTH, score_toxicity


def terms(text):
    found = Counter()
    for word in text.lower().split():
        padded = f" {word} "
        found.update([padded] if len(padded) < WIDTH else [padded[i:i + WIDTH] for i in range(len(padded) - WIDTH + 1)])
    return found


def test_evidence_equals_brute_force(spark):
    rng = random.Random(8)
    words = ["a", "to", "cat", "river", "mountains", "grumblax", "Évian", "水"]  # made up, like the labels
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(60)]
    toxic = {i: int("grumblax" in texts[i]) for i in range(40)}
    found = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                           spark.createDataFrame(list(toxic.items()), "doc_id bigint, toxic int"), neighbours=5).collect()

    bags = [terms(text) for text in texts]
    n, n_toxic = len(toxic), sum(toxic.values())
    importance = {}
    for term in {term for i in toxic for term in bags[i]}:
        held = [i for i in toxic if term in bags[i]]
        expected = len(held) * n_toxic / n
        spread = expected * (1 - len(held) / n) * (1 - n_toxic / n)
        idf = 1 + log((1 + len(texts)) / (1 + sum(term in bag for bag in bags)))
        importance[term] = idf * abs(sum(toxic[i] for i in held) - expected) / sqrt(spread) if spread > 0 else 0
    vectors = [{term: (1 + log(count)) * importance[term] for term, count in bag.items() if term in importance} for bag in bags]
    norm = [sqrt(sum(weight ** 2 for weight in vector.values())) or 1 for vector in vectors]
    for row in found:
        own = vectors[row["doc_id"]]
        cosines = sorted((sum(weight * vectors[i].get(term, 0) for term, weight in own.items()) / norm[i] / norm[row["doc_id"]]
                          for i in toxic), reverse=True)
        assert [e["cosine"] for e in row["evidence"]] == pytest.approx([c for c in cosines[:5] if c > 0], abs=1e-5)
