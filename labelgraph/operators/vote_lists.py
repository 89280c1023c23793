"""Votes that neighbours cast in every step of a propagation, moved as lists.

The adjacency is kept by speaker: a row of ``neighbour_lists`` holds one
speaker's listeners as lists, so a step joins a speaker's labels once and not
once per neighbour. Inside the tasks numpy looks up what each listener hears.
A task packs the votes for one partition of listeners into one row, Spark
shuffles these rows, and the receiving task picks each listener's label.

Hubs are spread: a hub's listeners are cut into several lists, and its votes
are totalled where they are cast and then dealt by label to all partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgraph.functions.hashing import seeded_hashes

#: Votes that a task looks up at a time.
CHUNK = 1 << 19
#: A listening task gets at least and at most about this many votes.
FEWEST_VOTES, MOST_VOTES = 50_000, 2_000_000

VOTES = "part int, hub boolean, ids binary, labels binary, scores binary"

#: Listeners, heard labels and scores.
Votes = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class NeighbourLists:
    """Persisted rows ``(nbr, salt, blk, hub, ids, scores)``: listeners ``ids`` of the speaker ``nbr``."""

    rows: DataFrame
    hot_ids: DataFrame | None
    parts: int

    def release(self) -> None:
        self.rows.unpersist()


def neighbour_lists(adj: DataFrame, score: str, block_of: Callable[[Column], Column],
                    hot_ids: DataFrame | None) -> NeighbourLists:
    """The adjacency ``(id, nbr, score)`` by speaker, persisted for a whole run."""
    n = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = adj.select("id", "nbr", F.col(score).alias("s"), block_of(F.col("id")).cast("int").alias("blk"))
    salt, hub = F.lit(0), F.lit(False)
    if hot_ids is not None:
        entries = (entries.join(F.broadcast(hot_ids.select(F.col("id").alias("nbr"), "salts")), "nbr", "left")
                   .join(F.broadcast(hot_ids.select("id", F.lit(True).alias("hot"))), "id", "left"))
        salt = F.coalesce(F.pmod(F.xxhash64("id"), F.col("salts")).cast("int"), F.lit(0))
        hub = F.col("hot").isNotNull()
    rows = (entries.select("id", "nbr", "s", "blk", salt.alias("salt"), hub.alias("hub"))
            .repartition(n, "nbr", "salt").groupBy("nbr", "salt", "blk", "hub")
            .agg(F.collect_list("id").alias("ids"), F.collect_list("s").alias("scores"))
            .sortWithinPartitions("blk").persist(StorageLevel.MEMORY_AND_DISK))
    votes = rows.agg(F.sum(F.size("ids"))).first()[0] or 0
    parts = max(1, min(n, votes // FEWEST_VOTES), -(-votes // MOST_VOTES))
    return NeighbourLists(rows, hot_ids, parts)


def heard_labels(lists: NeighbourLists, speakers: DataFrame, block: int, tie_step: int | None,
                 draw_step: int | None = None) -> DataFrame:
    """``(id, label)``: the label with the highest score among what each vertex of ``block`` hears.

    ``speakers`` holds ``(id, said)``: a label, or with ``draw_step`` a list of
    labels, of which every copy of a neighbour says one drawn by a seeded hash.
    Ties go to the smallest hash for ``tie_step``, or without one to the smallest label.
    """
    said = speakers.select(F.col("id").alias("nbr"), "said")
    if lists.hot_ids is None:
        said = said.withColumn("salt", F.lit(0))
    else:
        salts = F.broadcast(lists.hot_ids.select(F.col("id").alias("nbr"), "salts"))
        last = F.coalesce("salts", F.lit(1)) - 1
        said = said.join(salts, "nbr", "left").select("nbr", "said", F.explode(F.sequence(F.lit(0), last)).alias("salt"))
    parts = lists.parts

    def speak(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hub in (False, True):
                rows = batch.filter(pc.equal(batch["hub"], hub))
                for votes in spoken(rows, draw_step) if rows.num_rows else ():
                    yield dealt(votes, parts, hub)

    def listen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [batch for batch in batches if batch.num_rows]
        for hub in (False, True):
            votes = unpacked([batch.filter(pc.equal(batch["hub"], hub)) for batch in packed])
            if len(votes[0]):
                ids, labels, scores, ties = best(totals(votes), tie_step, hub)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in (ids, labels, scores, ties)],
                                                 ["id", "label", "score", "tie"])

    votes = (lists.rows.where(F.col("blk") == block).join(said, ["nbr", "salt"])
             .select("nbr", "hub", "ids", "scores", "said").mapInArrow(speak, VOTES))
    found = (votes.repartitionById(parts, "part")
             .mapInArrow(listen, "id bigint, label bigint, score bigint, tie bigint"))
    if lists.hot_ids is None:
        return found.select("id", "label")
    key = F.struct((-F.col("score")).alias("neg_score"), "tie", "label")
    return found.groupBy("id").agg(F.min(key).alias("_best")).select("id", F.col("_best.label").alias("label"))


def spoken(rows: pa.RecordBatch, draw_step: int | None) -> Iterator[Votes]:
    """What the listeners in ``rows`` hear, a bounded number of votes at a time."""
    ids, scores = (rows[name].flatten().to_numpy() for name in ("ids", "scores"))
    speaker = np.repeat(np.arange(rows.num_rows), rows["ids"].value_lengths().to_numpy())
    if draw_step is None:
        labels = rows["said"].to_numpy()
        for at in range(0, len(ids), CHUNK):
            piece = slice(at, at + CHUNK)
            yield ids[piece], labels[speaker[piece]], scores[piece]
        return
    names, labels = rows["nbr"].to_numpy(), rows["said"].flatten().to_numpy()
    lengths = rows["said"].value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(lengths) - lengths
    ends = np.cumsum(scores)
    for at in range(0, int(ends[-1]), CHUNK):
        copy = np.arange(at, min(at + CHUNK, int(ends[-1])))
        entry = np.searchsorted(ends, copy, "right")
        number = copy - (ends[entry] - scores[entry]) + 1
        by = speaker[entry]
        drawn = seeded_hashes("speak", draw_step, ids[entry], names[by], number) % lengths[by]
        yield ids[entry], labels[first[by] + drawn], np.ones(len(copy), np.int64)


def totals(votes: Votes) -> Votes:
    """The summed score of each label for each listener, in the order of listeners and labels."""
    ids, labels, scores = votes
    order = np.lexsort((labels, ids))
    ids, labels = ids[order], labels[order]
    starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1])])
    return ids[starts], labels[starts], np.add.reduceat(scores[order], starts)


def best(votes: Votes, tie_step: int | None, always_tie: bool) -> tuple[np.ndarray, ...]:
    """Listeners with their best label, its score and its tie-break. Hubs are compared
    again between tasks, so that they always need the latter (``always_tie``)."""
    ids, labels, scores = votes
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    sizes = np.diff(np.r_[starts, len(ids)])
    top = scores == np.repeat(np.maximum.reduceat(scores, starts), sizes)
    ids, labels, scores = ids[top], labels[top], scores[top]
    ties = np.zeros(len(ids), np.int64)
    if tie_step is not None:
        same = ids[1:] == ids[:-1]
        tied = np.r_[False, same] | np.r_[same, False] | always_tie
        ties[tied] = seeded_hashes("tie", tie_step, ids[tied], labels[tied])
        order = np.lexsort((labels, ties, ids))
        ids, labels, scores, ties = ids[order], labels[order], scores[order], ties[order]
    winner = np.r_[True, ids[1:] != ids[:-1]]
    return ids[winner], labels[winner], scores[winner], ties[winner]


def dealt(votes: Votes, parts: int, hub: bool) -> pa.RecordBatch:
    """One row of packed votes for each partition of listeners."""
    if hub:
        votes = totals(votes)
    key = votes[0].astype(np.uint64)
    if hub:
        key = key * np.uint64(31) + votes[1].astype(np.uint64)
    # Multiplying spreads ids that share a factor with the number of partitions.
    part = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16 if parts < 1 << 16 else np.uint64), kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    offsets = pa.py_buffer((np.r_[starts, len(part)] * 8).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(column[order])])
              for column in votes]
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array([hub] * len(starts)), *packed],
                                      ["part", "hub", "ids", "labels", "scores"])


def unpacked(batches: list[pa.RecordBatch]) -> Votes:
    """The votes of packed rows."""
    return tuple(np.frombuffer(b"".join([value for batch in batches for value in batch[name].to_pylist()]), np.int64)
                 for name in ("ids", "labels", "scores"))
