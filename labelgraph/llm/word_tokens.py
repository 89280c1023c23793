"""Token ids of whole texts, encoding each distinct word only once.

A tokenizer that splits text with a pattern before merging never joins a space
to the character before it. So a text may be cut before every space that
follows a non-space character, its parts encoded on their own, and the ids
joined again without changing any of them. Corpora repeat their words, so most
parts have been encoded before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space that a tokenizer may join to a space after it; texts with any of it are encoded as a whole.
UNSAFE = (r"[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
          r"|[ \n] ")
SAFE_CUT = re.compile(r"(?<=\S)(?= )")

#: Stands between words that are encoded together; it forms tokens of its own.
SEPARATOR = " \x01"
WORDS_TOGETHER = 1_000
#: How vocabularies write a space before a token, and the end of a word after one.
SPACE, WORD_END = "\u0120", "</w>"

#: Texts of more characters are encoded in pieces, which bounds the memory a text takes.
LONG_TEXT = 1 << 21

#: Distinct words remembered by one Python worker; beyond it the memory starts anew.
MAX_WORDS = 700_000


class WordTokenizer:
    """Encodes texts as the tokenizer file's own library does, without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        # A word of letters only has one token that begins with a space, or one that ends a word.
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.closes = any(name.endswith(WORD_END) for name in names)
        self.marks_word = np.array([name.endswith(WORD_END) if self.closes else name.startswith(SPACE)
                                    for name in names])
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = [np.empty(0, np.uint32)]
        self.ends = np.zeros(1, np.int64)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that are encoded one by one, and the number of ids of each."""
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(lists), np.uint32),
                np.fromiter(map(len, lists), np.int64, len(lists)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space before each, many in one call of the tokenizer."""
        if all(map(str.isalpha, words)):
            ids, _ = self._encode_each([" " + " ".join(words)])
            marks = np.flatnonzero(self.marks_word[ids])
            if len(marks) == len(words):
                return ids, np.diff(marks, prepend=-1) if self.closes else np.diff(marks, append=len(ids))
        ids, _ = self._encode_each(["".join(f" {word}{SEPARATOR}" for word in words)])
        marks = np.flatnonzero(ids == self.separator[-1])
        if len(marks) != len(words):  # a word holds the separator's own character
            return self._encode_each([" " + word for word in words])
        width = len(self.separator)
        keep = np.ones(len(ids), bool)
        for back in range(width):
            keep[marks - back] = False
        return ids[keep], np.diff(marks, prepend=-1) - width

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, those of letters only before the others."""
        words.sort(key=str.isalpha, reverse=True)
        letters = sum(map(str.isalpha, words))
        for own in (words[:letters], words[letters:]):
            for start in range(0, len(own), WORDS_TOGETHER):
                run = own[start:start + WORDS_TOGETHER]
                self.index.update(zip(run, range(len(self.ends) - 1, len(self.ends) - 1 + len(run)), strict=True))
                self._add(*self._encode_words(run))

    def _add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids.append(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of the texts, and where each text's words end."""
        if len(self.index) > MAX_WORDS:
            self._forget()
        whole = pc.match_substring_regex(texts, UNSAFE)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        stops = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.values.dictionary_encode()
        words = coded.dictionary.to_pylist()
        known = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(known < 0)):
            self._learn([words[i] for i in new])
            known[new] = [self.index[words[i]] for i in new]
        numbers = known[coded.indices.to_numpy()]
        # A text's first word has no space before it, so it gets a number of its own for this call.
        firsts = pc.if_else(whole, texts, parts.values.take(pa.array(stops[:-1])))
        numbers[stops[:-1]] = len(self.ends) - 1 + np.arange(len(texts))
        self.kept = len(self.ends), len(self.ids)
        self._add(*self._encode_each(firsts.to_pylist()))
        return numbers, stops

    def _drop_firsts(self) -> None:
        self.ends, self.ids = self.ends[:self.kept[0]], self.ids[:self.kept[1]]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        numbers, stops = self._words(texts)
        totals = np.concatenate([[0], np.cumsum(np.diff(self.ends)[numbers])])
        self._drop_firsts()
        return np.diff(totals[stops])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and the number of ids of each text."""
        numbers, stops = self._words(texts)
        lengths = np.diff(self.ends)[numbers]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        # 32 bits are enough for a run's positions and halve what they take.
        at = np.repeat((self.ends[numbers] - totals[:-1]).astype(np.int32), lengths)
        at += np.arange(totals[-1], dtype=np.int32)
        ids = np.concatenate(self.ids)
        self._drop_firsts()
        self.ids = [ids[:self.ends[-1]]]
        return ids[at], np.diff(totals[stops])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on each core
    return WordTokenizer(path)


def cut_long(text: str, most: int) -> list[str]:
    """Pieces of about ``most`` characters, cut where no token can span the cut."""
    pieces, start = [], 0
    while len(text) - start > most and (cut := SAFE_CUT.search(text, start + most)):
        pieces.append(text[start:cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def text_runs(batch: pa.RecordBatch, most: int = 1 << 23) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of rows with about ``most`` bytes of text, one row at least, and their texts (null: empty)."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        run = batch.slice(start, stop - start)
        yield run, pc.fill_null(run["text"], "")
        start = stop
    pa.default_memory_pool().release_unused()  # workers wait for their next task with little memory


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts with long ones cut into pieces, and where each text's pieces begin."""
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= LONG_TEXT:
        return texts, np.arange(len(texts))
    pieces = [cut_long(text, LONG_TEXT) for text in texts.to_pylist()]
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    return pa.array(chain.from_iterable(pieces), pa.string()), starts


def encode_texts(path: str, texts: pa.Array, end_id: int) -> list[np.ndarray]:
    """The ids of each text, followed by ``end_id``."""
    pieces, starts = _pieces(texts)
    ids, counts = word_tokenizer(path).encode(pieces)
    ends = np.cumsum(np.add.reduceat(counts, starts))
    return np.split(np.insert(ids, ends, end_id), ends[:-1] + np.arange(1, len(ends)))


def count_tokens(path: str, texts: pa.Array) -> np.ndarray:
    """The number of tokens of each text."""
    pieces, starts = _pieces(texts)
    return np.add.reduceat(word_tokenizer(path).count(pieces), starts)
