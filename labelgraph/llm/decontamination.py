"""Finding benchmark passages in documents by greedy string tiling.

Documents and benchmark items are compared by words. Karp-Rabin hashes of all
runs of five words are joined; runs of hits on one diagonal are common
passages. The longest passage is marked in both texts, then the longest one
that overlaps no mark, and so on. The share of an item's words that end up
marked is its coverage. The order of the passages plays no part, so an item
whose sentences were moved around is found as well. An item of fewer than five
words is one run of all its words.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from labelgraph.llm.columns import attach
from labelgraph.llm.hash_filter import HashFilter, bitmap_of
from labelgraph.session import materialize, new_scratch_folder

#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff" \
           "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
#: Each of these letters counts as a word.
WORD = re.compile(rf"(?![\W_])[{UNSPACED}]|[^\W_{UNSPACED}]+")
#: Factor of the rolling hash; any large odd number will do.
BASE = np.uint64(0x9E3779B97F4A7C15)

HITS = "id bigint, version bigint, n_words int, hash bigint, positions array<int>"
#: Equal runs of a document and an item are listed in pairs up to this number, and looked at one after the other beyond it.
LISTED_PAIRS = 1 << 20


def word_hashes(text: str) -> np.ndarray:
    words = WORD.findall(text.lower())
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``width`` words."""
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        rolled = rolled * BASE + words[i:i + len(rolled)]
    return rolled.view(np.int64)


def _runs(texts: DataFrame, widths: list[int], bits: bytes | None) -> DataFrame:
    """A row for every different run of words of ``texts(id, version, text)`` that passes the filter, with its positions.

    Without a filter, a text that is shorter than a run is one run.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bits is None else HashFilter(bits)
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"].to_pylist()):
                words = word_hashes(text or "")
                for width in widths if len(words) else []:
                    hashes = run_hashes(words, min(width, len(words)) if known is None else width)
                    at = np.arange(len(hashes)) if known is None else np.flatnonzero(known.passes(hashes))
                    at = at[np.argsort(hashes[at], kind="stable")]
                    if len(at):
                        first = np.flatnonzero(np.diff(hashes[at], prepend=~hashes[at[0]]))
                        found.append((np.full(len(first), row), np.full(len(first), len(words)), hashes[at[first]],
                                      np.diff(np.append(first, len(at))), at))
            if found:
                rows, n_words, hashes, sizes, at = map(np.concatenate, zip(*found, strict=True))
                taken = pa.array(rows)
                positions = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(at, pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(taken), batch["version"].take(taken), pa.array(n_words, pa.int32()),
                    pa.array(hashes, pa.int64()), positions], ["id", "version", "n_words", "hash", "positions"])

    return texts.mapInArrow(find, HITS)


def tile(doc_at: np.ndarray, item_at: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(length, first doc word, first item word)`` of the passages that get marked.

    The arguments are the positions at which runs of ``width`` words are equal.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    doc_at, item_at = doc_at[order].astype(np.int64), item_at[order].astype(np.int64)
    new = np.flatnonzero((np.diff(item_at, prepend=-9) != 1) | (np.diff(doc_at, prepend=-9) != 1))
    lengths = np.diff(np.append(new, len(item_at))) + width - 1
    matches = [(-n, i, d) for n, i, d in zip(lengths.tolist(), item_at[new].tolist(), doc_at[new].tolist(), strict=True)]
    heapq.heapify(matches)
    item_marks, doc_marks, tiles = set(), set(), []
    while matches:
        length, i, d = heapq.heappop(matches)
        free = [j for j in range(-length) if i + j not in item_marks and d + j not in doc_marks]
        if len(free) == -length:
            tiles.append((-length, d, i))
            item_marks.update(range(i, i - length))
            doc_marks.update(range(d, d - length))
            continue
        # Marks cover part of the match; what lies between them may still be long enough.
        start = 0
        for end in range(1, len(free) + 1):
            if end == len(free) or free[end] != free[end - 1] + 1:
                if end - start >= width:
                    heapq.heappush(matches, (start - end, i + free[start], d + free[start]))
                start = end
    return tiles


def tile_in_turn(doc_at: list[np.ndarray], item_at: list[np.ndarray], width: int) -> list[tuple[int, int, int]]:
    """The same as :func:`tile`, from the positions of each run of words in both texts.

    Where a text repeats itself, there are too many pairs of positions to list.
    This goes through the document once for each passage and only remembers
    how long the matches are that end at its last run of words.
    """
    codes = np.repeat(np.arange(len(doc_at)), [len(at) for at in doc_at])
    at = np.concatenate(doc_at)
    order = np.argsort(at)
    at, codes = at[order], codes[order]
    n_items = 1 + max(int(own.max()) for own in item_at)
    equal = np.zeros((len(item_at), n_items + 1), bool)
    for code, own in enumerate(item_at):
        equal[code, own + 1] = True
    doc_free, tiles = np.ones(len(at), bool), []
    while True:
        best, lengths, last = (0, 0, 0), np.zeros(n_items + 1, np.int64), -2
        for d, code, free in zip(at.tolist(), codes.tolist(), doc_free.tolist(), strict=True):
            if not free:
                continue
            before = lengths[:-1] if d == last + 1 else 0
            lengths = np.append(0, (before + 1) * equal[code, 1:])
            longest = int(lengths.max())
            if longest and longest >= best[0]:
                i = int(lengths.argmax()) - longest  # the first run of words of the match, from 0
                best = max(best, (longest, -i, longest - 1 - d))
            last = d
        n, i, d = best[0], -best[1], -best[2]
        if not n:
            return tiles
        tiles.append((n + width - 1, d, i))
        # No later passage may hold a word of this one.
        doc_free &= (at <= d - width) | (at >= d + n + width - 1)
        equal[:, max(0, i - width + 1) + 1:i + n + width] = False


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, width: int = 5) -> DataFrame:
    """The benchmark items that documents hold, as pairs of document and item.

    Compares every row of ``docs(doc_id, text)`` with every one of
    ``benchmark(item_id, text)`` in lower case, without punctuation. Returns
    ``doc_id``, ``version`` (a hash of the text, for rows with the same id),
    ``item_id``, ``coverage`` (share of the item's words that are tiled),
    ``longest`` (words of the longest passage) and ``passages``, for pairs with
    at least ``coverage``. Items of fewer than ``width`` words are found where all
    their words follow one another. Null and empty texts hold nothing. Repeated
    rows give one pair.
    """
    spark = docs.sparkSession
    version = F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")
    items = materialize(_runs(benchmark.select(F.col("item_id").alias("id"), version, "text"), [width], None).distinct(),
                        new_scratch_folder(spark, "benchmark-runs"))
    short = [row["n_words"] for row in items.where(F.col("n_words") < width).select("n_words").distinct().collect()]
    hits = (_runs(docs.select(F.col("doc_id").alias("id"), version, "text"), [width, *short],
                  bitmap_of(items, F.col("hash")))
            .select(F.col("id").alias("doc_id"), "version", F.col("positions").alias("doc_at"), "hash"))
    hits = materialize(hits.distinct(), new_scratch_folder(spark, "document-runs"))
    # A run of words that very many documents hold is met by its items where it lies.
    holders = items.groupBy("hash").agg(F.collect_list(F.struct(
        F.col("id").alias("item_id"), F.col("version").alias("item_version"), "n_words",
        F.col("positions").alias("item_at"))).alias("items"))
    holders = materialize(holders.join(hits.groupBy("hash").agg(F.count("*").alias("n_hits")), "hash"),
                          new_scratch_folder(spark, "shared-runs"))
    pairs = (attach(hits, holders, "hash", "n_hits").select("doc_id", "version", "doc_at", F.inline("items"))
             .groupBy("doc_id", "version", "item_id", "item_version", "n_words")
             .agg(F.collect_list(F.struct("doc_at", "item_at")).alias("hits"))
             # Each position can tile so many words at most.
             .where(F.size(F.flatten("hits.item_at")) * width >= F.col("n_words") * coverage)
             .select("doc_id", "version", "item_id", "n_words", F.col("hits.doc_at").alias("doc_at"),
                     F.col("hits.item_at").alias("item_at")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiled = []
            for doc_at, item_at, n in zip(batch["doc_at"], batch["item_at"], batch["n_words"].to_pylist(), strict=True):
                doc_at, item_at = ([own.values.to_numpy() for own in column] for column in (doc_at, item_at))
                if sum(len(d) * len(i) for d, i in zip(doc_at, item_at, strict=True)) > LISTED_PAIRS:
                    tiled.append(tile_in_turn(doc_at, item_at, min(width, n)))
                else:
                    tiled.append(tile(np.concatenate([np.repeat(d, len(i)) for d, i in zip(doc_at, item_at, strict=True)]),
                                      np.concatenate([np.tile(i, len(d)) for d, i in zip(doc_at, item_at, strict=True)]),
                                      min(width, n)))
            covered = np.array([sum(t[0] for t in tiles) for tiles in tiled], float)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["version"], batch["item_id"],
                pa.array(covered / batch["n_words"].to_numpy(), pa.float64()),
                pa.array([max((t[0] for t in tiles), default=0) for tiles in tiled], pa.int32()),
                pa.array([len(tiles) for tiles in tiled], pa.int32())],
                ["doc_id", "version", "item_id", "coverage", "longest", "passages"])

    return (pairs.mapInArrow(measure, "doc_id bigint, version bigint, item_id bigint, coverage double, "
                                      "longest int, passages int")
            .where(F.col("coverage") >= coverage))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, width: int = 5) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; rows without an id stay.

    An item of fewer than ``width`` words says too little about where a text is from, so no row goes because of it.
    """
    leaked = find_leaks(docs, benchmark, coverage, width).where(F.col("longest") >= width).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")
