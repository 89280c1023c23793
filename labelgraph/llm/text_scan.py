"""Counting words, distinct words, characters and symbols in one pass over UTF-8 bytes.

A table gives each byte its class, and the class before it is all the state
the pass needs: a word begins where a word byte follows a space, and every byte
that doesn't continue a character is a code point. Numpy steps through many
texts at once. The words found go into a hash table as spans of the buffer,
and each is compared with the span it meets there byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Classes of bytes, as flags.
SPACE, CAPITAL, SYMBOL, CONTINUES = 1, 2, 4, 8
CLASS_OF = np.zeros(256, np.uint8)
CLASS_OF[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASS_OF[ord("A"):ord("Z") + 1] = CAPITAL
CLASS_OF[list(b"#$%&*|")] = SYMBOL
CLASS_OF[0x80:0xC0] = CONTINUES

#: Texts are scanned together in buffers of about so many bytes; a longer text takes several.
BUFFER_BYTES = 1 << 20
#: Factor of the words' hashes; any odd number with well-mixed bits will do.
BASE = 0x9E3779B97F4A7C15
#: The columns of the counts.
WORDS, DISTINCT, CHARS, CAPITALS, SYMBOLS = range(5)


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordTable:
    """Scans buffers of texts and tells the distinct words of each."""

    def __init__(self) -> None:
        self._up = self._down = np.empty(0, np.uint64)

    def _hashes(self, buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hashes of spans, from running sums over the buffer."""
        if len(buffer) >= len(self._up):
            self._up = _powers(BASE, 2 * len(buffer) + 1)
            self._down = _powers(pow(BASE, -1, 1 << 64), 2 * len(buffer) + 1)
        sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum((buffer + np.uint64(1)) * self._up[:len(buffer)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self._down[starts]

    def scan(self, buffer: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(counts, texts, starts, ends)`` for texts that begin at ``begins`` in ``buffer``.

        ``counts`` has a row for each text. The other arrays have one span for
        each distinct word of each text.
        """
        classes = CLASS_OF[buffer]
        counts = np.zeros((len(begins), 5), np.int64)
        edges = np.append(begins, len(buffer))
        for column, hit in ((CHARS, classes != CONTINUES), (CAPITALS, classes == CAPITAL), (SYMBOLS, classes == SYMBOL)):
            counts[:, column] = np.diff(np.concatenate([[0], np.cumsum(hit)])[edges])
        space = classes == SPACE
        fresh = np.zeros(len(buffer) + 1, bool)  # where a text begins, no word goes on
        fresh[edges] = True
        starts = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | fresh[:-1]))
        ends = np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | fresh[1:])) + 1
        # Of several texts that begin at the same place, all but the last are empty.
        texts = np.searchsorted(begins, starts, side="right") - 1
        counts[:, WORDS] = np.bincount(texts, minlength=len(begins))
        own = self._distinct(buffer, texts, starts, ends)
        counts[:, DISTINCT] = np.bincount(texts[own], minlength=len(begins))
        return counts, texts[own], starts[own], ends[own]

    def _distinct(self, buffer: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of spans that no other span of the same text in the table equals."""
        mask = (1 << int(2 * len(starts)).bit_length()) - 1
        mixed = (self._hashes(buffer, starts, ends) ^ (texts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(BASE)
        slots = (mixed >> np.uint64(32)).astype(np.int64) & mask
        table = np.full(mask + 1, -1, np.int64)
        waiting = np.arange(len(starts))
        while len(waiting):
            free = table[slots] < 0
            table[slots[free]] = waiting[free]  # of several for one slot, one gets it
            holders = table[slots]
            # Equal words try the same slots in the same order, so they meet.
            other = holders != waiting
            other[other] = ~self._equal(buffer, texts, starts, ends, waiting[other], holders[other])
            waiting, slots = waiting[other], slots[other] + 1 & mask
        return table[table >= 0]

    @staticmethod
    def _equal(buffer: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray, left: np.ndarray,
               right: np.ndarray) -> np.ndarray:
        lengths = ends[left] - starts[left]
        same = (texts[left] == texts[right]) & (lengths == ends[right] - starts[right])
        left, right, sizes = left[same], right[same], lengths[same]
        first = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(first, sizes)
        differ = buffer[np.repeat(starts[left], sizes) + within] != buffer[np.repeat(starts[right], sizes) + within]
        same[same] = np.add.reduceat(differ, first, dtype=np.int64) == 0 if len(first) else True
        return same


def buffers(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs ``(first, last)`` of texts that together have about ``BUFFER_BYTES``."""
    sizes = np.array(pc.binary_length(texts).fill_null(0))
    runs = (np.cumsum(sizes) - sizes) // BUFFER_BYTES
    cuts = np.flatnonzero(np.diff(runs, prepend=-1))
    yield from zip(cuts.tolist(), [*cuts[1:].tolist(), len(sizes)], strict=True)


def scan_texts(texts: pa.Array, table: WordTable) -> np.ndarray:
    """For each text its words, distinct words, code points, capitals A-Z and symbols; null counts as empty."""
    counts = np.zeros((len(texts), 5), np.int64)
    for first, last in buffers(texts):
        run = [text.as_buffer() if text.is_valid else b"" for text in texts[first:last].cast(pa.large_binary())]
        sizes = np.array([len(text) for text in run])
        small = np.flatnonzero(sizes <= BUFFER_BYTES)
        joined = np.frombuffer(b"".join(run[i] for i in small), np.uint8)
        counts[first + small] = table.scan(joined, np.cumsum(sizes[small]) - sizes[small])[0]
        for i in np.flatnonzero(sizes > BUFFER_BYTES):
            counts[first + i] = scan_long_text(np.frombuffer(run[i], np.uint8), table)
    return counts


def scan_long_text(text: np.ndarray, table: WordTable) -> np.ndarray:
    """The same for one text, in parts that end with a space; only its distinct words are kept in between."""
    counts, seen, start = np.zeros(5, np.int64), set(), 0
    while start < len(text):
        end = start + BUFFER_BYTES
        while end < len(text) and not (spaces := np.flatnonzero(CLASS_OF[text[start:end]] == SPACE)).size:
            end += end - start  # a word longer than the buffer
        if end < len(text):
            end = start + int(spaces[-1]) + 1
        part = text[start:end]
        found, _, starts, ends = table.scan(part, np.zeros(1, np.int64))
        seen.update(part[a:b].tobytes() for a, b in zip(starts, ends, strict=True))
        counts += found[0]
        start = end
    counts[DISTINCT] = len(seen)
    return counts
