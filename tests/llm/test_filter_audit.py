"""The text scanner and the audit of filters against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from labelgraph.llm import text_scan
from labelgraph.llm.filter_audit import audit_filters


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    words = text.encode().split()
    return [len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))]


@pytest.mark.parametrize("size", [7, 64, 1 << 20])
def test_scan_equals_plain_counts(monkeypatch, size):
    monkeypatch.setattr(text_scan, "BUFFER_BYTES", size)
    rng = random.Random(size)
    texts = ["".join(rng.choices("aAb #é \t\x0b水🙂", k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "x" * 500, "x" * 500 + " " + "x" * 500, "ab ab", "ba ab", None]
    found = text_scan.scan_texts(pa.array(texts), text_scan.WordTable())
    assert found.tolist() == [plain_counts(text) for text in texts]


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(text_scan.WordTable, "_hashes", lambda self, buffer, starts, ends: (0 * starts).astype("u8"))
    assert text_scan.scan_texts(pa.array(["a b c a b d", "a a"]), text_scan.WordTable())[:, 1].tolist() == [4, 1]


def brute_force(docs, labels):
    """For each part, order and step the counts, from the set of filters that each document fails."""
    failed = []
    for doc_id, part, text in docs:
        words, distinct, chars, capitals, symbols = plain_counts(text)
        fails = {"A": words < 5, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 3 * chars, "D": symbols > 0,
                 "E": any(i is not None and doc_id is not None and i < doc_id and (t or "") == (text or "") for i, _, t in docs)}
        good, toxic = (any(row[0] == doc_id and row[at] == 1 for row in labels if doc_id is not None) for at in (1, 2))
        failed.append((part or "", "".join(f for f in "ABCDE" if fails[f]), good, toxic))
    found, shapley = {}, Counter()
    for part in {row[0] for row in failed}:
        for order in permutations("ABCDE"):
            left = [row[1:] for row in failed if row[0] == part]
            for step, own in enumerate(order, 1):
                removed = [row for row in left if own in row[0]]
                kept = [row for row in left if own not in row[0]]
                all_failing = [row for row in failed if row[0] == part and own in row[1]]
                found[part, "".join(order), step] = [
                    len(kept), len(removed), len(all_failing) - len(removed), sum(row[1] == own for row in all_failing),
                    sum(row[1] for row in removed), sum(row[2] for row in removed)]
                shapley[part, own] += len(removed)
                left = kept
    return {(part, order, step): [*counts, shapley[part, order[step - 1]]] for (part, order, step), counts in found.items()}


def test_audit_equals_brute_force(spark):
    rng = random.Random(2)
    docs = [(i, rng.choice(["x", "y", None, ""]), " ".join(rng.choices(["a", "b", "c", "D", "#"], k=rng.randrange(7))))
            for i in range(150)]
    docs += [(None, "x", "a b"), (None, "x", "a b"), docs[3], docs[3], (500, "x", None), (501, "y", ""), (7, "x", "a b c a b c")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(100)] + [(3, 1, 1), (None, 1, 1)]
    # The other columns have names that the operator uses itself.
    frame = spark.createDataFrame(docs, "doc_id bigint, lang string, text string").selectExpr("*", "1 as bits", "2 as part", "3 as n")
    found = audit_filters(frame, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), least_words=5).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found} == brute_force(docs, labels)
    assert audit_filters(frame.limit(0), frame.selectExpr("doc_id", "1 as quality", "0 as toxic")).count() == 0
