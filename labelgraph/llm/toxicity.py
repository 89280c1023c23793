"""Toxicity of texts, voted on by the most similar labelled examples.

Texts are compared by TF-IDF cosine over all their character runs, which also
match the inflected and compound forms of a word. Runs weigh more the more they
depend on the label, so that a few telling words outweigh a long text's topic.
The nearest examples are found exactly, by scoring every example. Examples are
grouped by vocabulary: runs that are common in a group are scored by a matrix
product for many texts at once, the others by an inverted index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.session import materialize, new_scratch_folder

#: Characters in a term.
WIDTH = 5
#: Factor of the terms' hashes; any large odd number will do.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Texts that are scored at once.
BATCH = 128
#: Groups of examples with a similar vocabulary, such as one language.
GROUPS = 16
#: The share of a group from which on a term is common there: a matrix row is then cheaper than postings.
COMMON = 0.07
#: Numbers that sum up an example's vocabulary when examples are grouped.
SKETCH = 256
#: The summed votes of neighbours that count as much as the share of toxic ones among all examples.
PRIOR = 0.5


def character_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's terms in ascending order, and how often each occurs.

    Terms are the runs of ``WIDTH`` characters in a word and the spaces around it; shorter words are one term.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # With so many spaces between them, no run touches two words.
    gap = " " * (WIDTH - 2)
    chars = np.frombuffer(f"{gap}{gap.join(words)}{gap} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(chars) - WIDTH + 1
    filled = chars != 32
    whole = np.where(filled[:n], filled[WIDTH - 2:][:n], filled[1:][:n])
    hashes = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        hashes = (hashes + chars[i:i + n]) * BASE
    return np.unique(hashes[whole], return_counts=True)


@dataclass
class ExampleIndex:
    """Examples as unit vectors: dense for the terms that are common in an example's group, else as postings.

    What is sent to the workers is only which terms each example has. Each worker builds the vectors from it.
    """

    ids: np.ndarray
    toxic: np.ndarray
    terms: np.ndarray  # hashes of all terms of the examples, ascending
    importance: np.ndarray  # of each term
    found: list[tuple[bytes, bytes]]  # the numbers of each example's terms, and how often each occurs; see pack_terms
    groups: np.ndarray  # the group of each example; see group_examples

    @cached_property
    def common(self) -> np.ndarray:
        """By term and group, whether enough of the group's examples hold the term."""
        holding = np.zeros((len(self.terms), GROUPS), np.int32)
        for group, packed in zip(self.groups.tolist(), self.found, strict=True):
            holding[unpack_terms(*packed)[0], group] += 1
        self.sizes = holding.sum(1)
        common = holding >= np.maximum(1, COMMON * np.bincount(self.groups, minlength=GROUPS))
        self.sizes -= np.where(common, holding, 0).sum(1)
        return common

    @cached_property
    def columns(self) -> np.ndarray:
        """The place of each term among those that are common in any group, and -1 for the others."""
        anywhere = self.common.any(1)
        return np.where(anywhere, np.cumsum(anywhere) - 1, -1)

    @cached_property
    def vectors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Where the postings of each term begin, their examples and weights; and the matrix of each group.

        A matrix comes with the columns of its terms and the examples it holds.
        """
        common, columns = self.common, self.columns
        pointers = np.append(0, np.cumsum(self.sizes, dtype=np.int64))
        examples, weights = np.empty(pointers[-1], np.int32), np.empty(pointers[-1], np.float32)
        free = pointers[:-1].copy()  # the next place for each term
        matrices = []
        for group in range(GROUPS):
            members = np.flatnonzero(self.groups == group)
            dense = common[:, group]
            rows = np.cumsum(dense) - 1
            matrix = np.zeros((np.count_nonzero(dense), len(members)), np.float32)
            for place, example in enumerate(members.tolist()):
                own, counts = unpack_terms(*self.found[example])
                values, inside = unit_vector(counts, self.importance[own]), dense[own]
                matrix[rows[own[inside]], place] = values[inside]
                own = own[~inside]
                examples[free[own]] = example
                weights[free[own]] = values[~inside]
                free[own] += 1
            matrices.append((columns[dense], members, matrix))
        self.found.clear()
        return pointers, examples, weights, matrices

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the terms that a text shares with any example, and their weights."""
        hashes, counts = character_runs(text)
        at = np.searchsorted(self.terms, hashes)
        known = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == hashes)
        return at[known], unit_vector(counts[known], self.importance[at[known]])

    def nearest(self, texts: list[str | None], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` examples of the largest positive cosine, with the cosines; equal ones by position."""
        pointers, examples, posted, matrices = self.vectors
        # Always the same shape, so that equal texts get equal sums.
        common = np.zeros((self.columns.max(initial=-1) + 1, BATCH), np.float32)
        dense = np.zeros((len(self.ids), BATCH), np.float32)
        for start in range(0, len(texts), BATCH):
            common[:] = 0
            spoken = []
            for i, text in enumerate(texts[start:start + BATCH]):
                terms, weights = self.vector(text)
                column = self.columns[terms]
                common[column[column >= 0], i] = weights[column >= 0]
                spoken.append((terms, weights))
            for columns, members, matrix in matrices:
                dense[members] = matrix.T @ common[columns]
            for (terms, weights), cosines in zip(spoken, np.ascontiguousarray(dense.T), strict=False):
                begin, sizes = pointers[terms], self.sizes[terms]
                at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
                votes = posted[at] * np.repeat(weights, sizes)
                cosines = cosines + np.bincount(examples[at], votes, len(self.ids))
                least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
                found = np.flatnonzero((cosines >= least) & (cosines > 0))
                found = found[np.argsort(-cosines[found], kind="stable")[:k]]
                yield found, cosines[found]


def pack_terms(numbers: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Most terms occur once, so the counts take next to no space."""
    return numbers.astype("<i4").tobytes(), zlib.compress(counts.astype("<i4").tobytes(), 1)


def unpack_terms(numbers: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(numbers, "<i4"), np.frombuffer(zlib.decompress(counts), "<i4")


def unit_vector(counts: np.ndarray, importance: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * importance
    return weights / max(np.sqrt(weights @ weights), 1e-30)


def group_examples(found: list[tuple[bytes, bytes]], importance: np.ndarray) -> np.ndarray:
    """A group for each example, by k-means over sums of its terms' weights.

    Groups only decide how the cosines are computed, not what they are.
    """
    sketches = np.zeros((len(found), SKETCH))
    for sketch, packed in zip(sketches, found, strict=True):
        own, counts = unpack_terms(*packed)
        sketch += np.bincount(own % SKETCH, unit_vector(counts, importance[own]), SKETCH)
    sketches -= sketches.mean(0)
    centres = sketches[np.linspace(0, len(found) - 1, GROUPS).astype(int)]
    for _ in range(10):
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-30)
        groups = np.argmax(sketches @ centres.T, axis=1)
        centres = np.stack([sketches[groups == group].sum(0) for group in range(GROUPS)])
    return groups


def label_dependence(in_toxic: np.ndarray, in_all: np.ndarray, n_toxic: int, n: int) -> np.ndarray:
    """The root of chi-squared for terms that so many toxic examples and so many of all hold; 1 if labels are all alike."""
    if n_toxic in (0, n):
        return np.ones(len(in_all))
    spread = in_all * (n - in_all) / n * (n_toxic / n) * (1 - n_toxic / n)
    # A term that all examples hold tells nothing.
    return np.abs(in_toxic - in_all * n_toxic / n) / np.sqrt(np.where(spread > 0, spread, np.inf))


def read_examples(docs: DataFrame, chosen: DataFrame) -> ExampleIndex | None:
    """The index of the documents in ``chosen(doc_id, toxic)``; None if there are none.

    The examples' terms are written once and numbered in the workers.
    """
    spark = docs.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [character_runs(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["toxic"], pa.array([terms.tobytes() for terms, _ in found], pa.binary()),
                pa.array([counts.astype(np.int32).tobytes() for _, counts in found], pa.binary())],
                ["doc_id", "toxic", "terms", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(terms.as_buffer(), np.int64) for terms in batch["terms"]]
            terms, at = np.unique(np.concatenate(held), return_inverse=True)
            toxic = np.repeat(batch["toxic"].to_numpy(), [len(own) for own in held])
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(at, minlength=len(terms))),
                                              pa.array(np.bincount(at, toxic, len(terms)).astype(np.int64))],
                                             ["term", "in_all", "in_toxic"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack_terms(np.searchsorted(known.value, np.frombuffer(terms.as_buffer(), np.uint64)),
                                 np.frombuffer(counts.as_buffer(), np.int32))
                      for terms, counts in zip(batch["terms"], batch["counts"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *map(pa.array, zip(*packed, strict=True))],
                                             ["doc_id", "toxic", "numbers", "counts"])

    examples = materialize(docs.join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
                           .mapInArrow(read, "doc_id bigint, toxic int, terms binary, counts binary"),
                           new_scratch_folder(spark, "example-terms"))
    held = (examples.mapInArrow(total, "term bigint, in_all bigint, in_toxic bigint").groupBy("term")
            .agg(F.sum("in_all").alias("in_all"), F.sum("in_toxic").alias("in_toxic")).toArrow())
    terms = held["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    terms, in_all, in_toxic = terms[order], held["in_all"].to_numpy()[order], held["in_toxic"].to_numpy()[order]
    known = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, holding = 0, np.zeros(len(known.value), np.int64)
        for batch in batches:
            n_docs += len(batch)
            for text in batch["text"].to_pylist() if len(holding) else []:
                hashes, _ = character_runs(text)
                at = np.minimum(np.searchsorted(known.value, hashes), len(holding) - 1)
                holding[at[known.value[at] == hashes]] += 1
            pa.default_memory_pool().release_unused()  # the worker's next task needs room for the index
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1), pa.int64()),
                                          pa.array(np.append(holding[held], n_docs), pa.int64())], ["term", "n"])

    totals = (docs.select("text").mapInArrow(count, "term bigint, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    holding = np.zeros(len(terms) + 1)  # the last one is the number of documents
    holding[totals["term"].to_numpy()] = totals["n"].to_numpy()
    idf = 1 + np.log((1 + holding[-1]) / (1 + holding[:-1]))
    rows = examples.mapInArrow(number, "doc_id bigint, toxic int, numbers binary, counts binary").toArrow().sort_by("doc_id")
    if not len(rows):
        return None
    toxic = rows["toxic"].to_numpy().astype(float)
    importance = idf * label_dependence(in_toxic, in_all, int(toxic.sum()), len(rows))
    found = list(zip(rows["numbers"].to_pylist(), rows["counts"].to_pylist(), strict=True))
    return ExampleIndex(rows["doc_id"].to_numpy(), toxic, terms, importance, found,
                        group_examples(found, importance))


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> Broadcast[ExampleIndex | None]:
    """The index of at most ``max_examples`` labelled documents, chosen by a hash of their id."""
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    chosen = F.broadcast(materialize(chosen, new_scratch_folder(spark, "examples")))
    return spark.sparkContext.broadcast(read_examples(docs.select("doc_id", "text"), chosen))


def vote(known: ExampleIndex | None, texts: list[str | None], neighbours: int) -> tuple[np.ndarray, list[list[dict]]]:
    """The score of each text, and the examples that it comes from."""
    scores, evidence = np.zeros(len(texts)), [[] for _ in texts]
    # Without terms there is nothing to compare.
    spoken = [i for i, text in enumerate(texts) if text and text.strip()] if known and len(known.terms) else []
    if spoken:
        for i, (near, cosines) in zip(spoken, known.nearest([texts[i] for i in spoken], neighbours), strict=True):
            scores[i] = (known.toxic[near] @ cosines + known.toxic.mean() * PRIOR) / (cosines.sum() + PRIOR)
            evidence[i] = [{"doc_id": j, "cosine": c} for j, c in
                           zip(known.ids[near].tolist(), cosines.tolist(), strict=True)]
    return scores, evidence


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, as many at a time as are scored at once, which bounds what a worker holds beside the index."""
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            yield batch.slice(start, BATCH)
        pa.default_memory_pool().release_unused()


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, neighbours: int = 15) -> DataFrame:
    """``(doc_id, score, evidence)`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` marks some of the documents; rows with a null are
    ignored. ``max_examples`` of them, chosen by a hash of their id, serve as
    examples, each with all its terms. Inverse document frequencies come from
    all documents.

    ``score`` is the estimated probability that the text is toxic: the share of
    toxic ones among the nearest examples, each weighted by its cosine, mixed with
    the share among all examples. It is 0 for null and blank texts, which say
    nothing, and without examples. ``evidence`` lists the ``(doc_id, cosine)`` of
    the nearest examples. Repeated rows are scored alike.
    """
    index = labelled_examples(docs, labels, max_examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores, evidence = vote(index.value, batch["text"].to_pylist(), neighbours)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(scores),
                pa.array(evidence, pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])))],
                ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, score double, evidence array<struct<doc_id: bigint, cosine: double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_examples: int = 10_000,
               neighbours: int = 15) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text scores ``threshold`` or more.

    Scores are those of :func:`score_toxicity`, so null and blank texts stay. Rows
    are judged where they are read: no text is shuffled.
    """
    index = labelled_examples(docs, labels, max_examples)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores, _ = vote(index.value, batch["text"].to_pylist(), neighbours)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
