"""Packing token sequences into training windows by non-negative least squares.

Documents are dealt to shards of bounded size, and each shard is packed by one
task. The lengths of a shard's documents form a histogram. Every way to fill a
window with up to three histogram bins is a column of a matrix, and non-negative
least squares finds how often to repeat each way so that together they use up
the histogram. The repeats are rounded down and filled with whole documents.
What remains is packed greedily: it is cut to fill the gaps of those windows and
then further windows. The last ids of a shard go to sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.llm.word_tokens import encode_texts, text_runs

#: Histogram bins in a window.
BINS = 64
#: Text bytes that one shard holds on average.
SHARD_BYTES = 8 << 20

#: A piece: the document's number in the shard, its first id and its length.
Piece = tuple[int, int, int]


@lru_cache(maxsize=1)
def combinations() -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """All ways to fill a window with one, two or three bins, also as the columns of a matrix."""
    ways = [(BINS,), *((a, BINS - a) for a in range(BINS // 2, BINS))]
    ways += [(a, b, BINS - a - b) for a in range(1, BINS) for b in range(1, a + 1) if 1 <= BINS - a - b <= b]
    matrix = np.zeros((BINS + 1, len(ways)))
    for column, way in enumerate(ways):
        for size in way:
            matrix[size, column] += 1
    return matrix, ways


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 200) -> np.ndarray:
    """The x of no negative entries that brings ``a @ x`` closest to ``b``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            wrong = free & (best <= 1e-12)
            if not wrong.any():
                break
            share = np.min(x[wrong] / np.maximum(x[wrong] - best[wrong], 1e-300))
            x += share * (best - x)
            free &= x > 1e-12
            x[~free] = 0
        x = best
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every id of documents with these lengths once.

    Every sequence is full or has a power of two as its length.
    """
    sequences: list[list[Piece]] = []
    bins: list[deque[Piece]] = [deque() for _ in range(BINS + 1)]
    for number, length in enumerate(lengths.tolist()):
        full = length // window
        sequences += [[(number, i * window, window)] for i in range(full)]
        if rest := length - full * window:
            bins[-(-rest * BINS // window)].append((number, full * window, rest))

    matrix, ways = combinations()
    repeats = non_negative_least_squares(matrix, np.array([len(x) for x in bins], float))
    started: list[list[Piece]] = []
    for way, times in zip(ways, np.floor(repeats + 1e-6).astype(int).tolist(), strict=True):
        for _ in range(times):
            if any(len(bins[size]) < way.count(size) for size in way):
                break
            started.append([bins[size].popleft() for size in way])

    # Long rests come first, so that few of them are cut.
    rests = deque(piece for own in reversed(bins) for piece in own)
    gaps = sum(window - sum(piece[2] for piece in sequence) for sequence in started)
    spare = sum(piece[2] for piece in rests)
    while gaps > spare:
        opened = started.pop()
        size = sum(piece[2] for piece in opened)
        gaps, spare = gaps - window + size, spare + size
        rests += opened

    def take(most: int) -> list[Piece]:
        taken = []
        while most and rests:
            number, start, length = rests.popleft()
            if length > most:
                rests.appendleft((number, start + most, length - most))
                length = most
            taken.append((number, start, length))
            most -= length
        return taken

    for sequence in started:
        sequence += take(window - sum(piece[2] for piece in sequence))
        sequences.append(sequence)
    spare = sum(piece[2] for piece in rests)
    while spare:
        size = window if spare >= window else 1 << spare.bit_length() - 1
        sequences.append(take(size))
        spare -= size
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Training sequences of at most ``window`` ids from every row of ``docs(doc_id, text)``.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    the piece), ``length``, ``doc_tokens`` (with ``end_id``), ``sequence_id``,
    ``offset`` (the sequence's ids before the piece) and ``ids`` (little-endian
    unsigned 32-bit integers). A null text is empty and has only the end id.
    Rows with equal or null ids are packed as documents of their own.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, texts in text_runs(batch):
                encoded = [ids.astype("<u4").tobytes() for ids in encode_texts(tokenizer, texts, end_id)]
                yield pa.RecordBatch.from_arrays([run["doc_id"], pa.array(encoded, pa.binary())], ["doc_id", "ids"])

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x.as_buffer(), "<u4") for x in table["ids"]]
        lengths = np.array([len(x) for x in ids], np.int64)
        first = key[0].as_py() << 32
        pieces = [(number, start, length, first + at, offset)
                  for at, sequence in enumerate(pack_lengths(lengths, window))
                  for (number, start, length), offset in
                  zip(sequence, np.cumsum([0, *(piece[2] for piece in sequence[:-1])]).tolist(), strict=True)]
        number, start, length, sequence_id, offset = np.array(pieces, np.int64).reshape(-1, 5).T
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(number)), "start": start, "length": length,
            "doc_tokens": lengths[number], "sequence_id": sequence_id, "offset": offset,
            "ids": pa.array([ids[n][s:s + k].tobytes() for n, s, k, _, _ in pieces], pa.binary())})

    shard = F.pmod(F.xxhash64("doc_id", F.crc32("ids")), F.lit(shards)).alias("shard")
    return (docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")
            .select(shard, "doc_id", "ids").groupBy("shard")
            .applyInArrow(pack, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint, ids binary"))
