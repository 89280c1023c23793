"""Groups of nearly equal texts by MinHash.

Texts are sets of word shingles. Of each set the minima of many universal hash
functions are taken and joined to bands; texts that share a band are
candidates. Signatures sort out most false ones, and the full sets decide.

Texts with equal sets are one class and take part once. The members of a band's
bucket are compared with its hub, the one that shares most bands with others,
and not with each other: what the hub links is one group already. Only members
that it doesn't link are then compared with the others around it, many at a
time, and just the links that join two groups are kept. This finds the same
groups as comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from labelgraph.llm.columns import attach
from labelgraph.llm.components import components
from labelgraph.llm.hash_filter import HashFilter, bitmap_of
from labelgraph.operators.skew import lookup_join
from labelgraph.session import materialize, new_scratch_folder

#: Texts of similarity 0.8 share one of 64 bands of 8 minima but for 8 in a million pairs.
BANDS, ROWS = 64, 8
#: Minima whose last byte is kept to compare signatures.
SIGNATURE = 128
#: Shingles hashed at a time, so that the hashes stay in the processor's cache.
AT_ONCE = 512

#: Texts on either side of a block that is compared at once.
BLOCK = 256

BASE = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of the text's distinct runs of ``width`` words, sorted; of all its words if they are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for i in range(width):
        rolled = rolled * BASE + hashes[i:i + len(rolled)]
    return np.unique(rolled)


class MinHasher:
    """The minima of BANDS * ROWS universal hash functions."""

    def __init__(self):
        random = np.random.default_rng(1)
        self.factor = random.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.offset = random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(short), AT_ONCE):
            hashed = self.factor * short[start:start + AT_ONCE]
            hashed += self.offset
            np.minimum(least, hashed.min(axis=1), out=least)
        return least


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher()
        for batch in batches:
            sizes, digests, signatures, buckets = [], [], [], []
            for text in batch["text"].to_pylist():
                own = shingles(text, width)
                least = hasher.minima(own)
                sizes.append(len(own))
                digests.append(xxh3_128_digest(own.tobytes()))
                signatures.append(least[:SIGNATURE].astype(np.uint8).tobytes())
                # A band's number keeps equal minima of different bands apart.
                buckets.append([xxh3_64_intdigest(band.tobytes(), seed) for seed, band in
                                enumerate(least.reshape(BANDS, ROWS))])
            flat = np.array(buckets, np.uint64).reshape(-1).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, flat),
            ], ["doc_id", "n_shingles", "digest", "signature", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, signature binary, buckets array<bigint>")


def _shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)`` of at least the documents in ``ids(id)``."""
    bits = bitmap_of(ids, F.xxhash64("id"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashFilter(bits)
        for batch in batches:
            wanted = batch.filter(pa.array(known.passes(batch["hash"].to_numpy())))
            sets = [shingles(text, width).view(np.int64) for text in wanted["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([wanted["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id").alias("hash"), "text").mapInArrow(
        take, "id bigint, shingles array<bigint>")


def _agreement(first: pa.Array, second: pa.Array) -> np.ndarray:
    """The share of equal bytes of two columns of signatures."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SIGNATURE) for x in (first, second))
    return (a == b).mean(axis=1)


def _hot_hubs(pairs: DataFrame) -> DataFrame:
    """``(id, salts)`` of the hubs with more than a partition's share of all ``pairs``, and how many shares they have."""
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.greatest(F.lit(1), F.floor(F.lit(pairs.count() / parts)))
    return (pairs.groupBy(F.col("hub").alias("id")).agg(F.ceil(F.count("*") / share).cast("int").alias("salts"))
            .where("salts > 1"))


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, similarity: float, hot: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough. The pairs of an ``a`` in ``hot`` are spread."""
    # Five standard deviations below the similarity that is asked for.
    least = similarity - 5 * sqrt(similarity * (1 - similarity) / SIGNATURE)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = _agreement(batch["signature_a"], batch["signature_b"]) >= least
                yield batch.select(["a", "b"]).filter(pa.array(kept))

    of = lambda table, end: table.select(*(F.col(c).alias(end if c == "id" else f"{c}_{end}") for c in table.columns))
    percent = round(100 * similarity)
    smaller, larger = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    likely_pairs = (lookup_join(pairs, "a", of(signatures, "a"), "a", hot).join(of(signatures, "b"), "b")
                    .where(100 * smaller >= percent * larger).select("a", "b", "signature_a", "signature_b")
                    .mapInArrow(likely, "a bigint, b bigint"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return (lookup_join(likely_pairs, "a", of(sets, "a"), "a", hot).join(of(sets, "b"), "b")
            .where(100 * common >= percent * union).select("a", "b"))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    rows, column = rows[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    counts = np.diag([float(len(x)) for x in sets])
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[own], column[own] - start] = 1
        counts += held @ held.T
    counts[np.diag_indices(len(sets))] = [len(x) for x in sets]
    return counts


def joining_links(ids: np.ndarray, groups: np.ndarray, apart: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Of all links between a text that is ``apart`` and any other, enough to join the groups that they join."""
    groups, links = groups.copy(), []
    for i in np.flatnonzero(apart):
        others = np.flatnonzero(linked[i] & (groups != groups[i]))
        for group, first in zip(*np.unique(groups[others], return_index=True), strict=True):
            links.append((int(ids[i]), int(ids[others[first]])))
            groups[groups == group] = groups[i]
    return links


def _links_around_hubs(around: DataFrame, sets: DataFrame, similarity: float, hot: DataFrame) -> DataFrame:
    """Links that join groups, from ``around(hub, id, component, apart)``.

    The texts around a hub are dealt to blocks, and each block of texts that are
    apart from it meets each block of all texts.
    """
    percent = round(100 * similarity)

    def compare(table: pa.Table) -> pa.Table:
        ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
        counts = common_counts([x.values.to_numpy() for x in table["shingles"].combine_chunks()])
        sizes = np.diag(counts)
        linked = 100 * counts >= percent * (sizes[:, None] + sizes - counts)
        links = joining_links(ids, groups, table["apart"].to_numpy(), linked)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    sizes = (around.groupBy("hub").agg(F.count("*").alias("n"), F.sum(F.col("apart").cast("int")).alias("n_apart"))
             .where("n > 1 and n_apart > 0"))
    dealt = lookup_join(around, "hub", sizes, "hub", hot).join(sets, "id")
    place = lambda n: F.pmod(F.xxhash64("id"), blocks(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    columns = ["id", "component", "shingles"]
    sides = dealt.where("apart").select("hub", place("n_apart").alias("i"), every("n").alias("j"), *columns, "apart")
    sides = sides.unionByName(dealt.select("hub", every("n_apart").alias("i"), place("n").alias("j"), *columns,
                                           F.lit(False).alias("apart")))
    return sides.groupBy("hub", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    A text is the set of its runs of ``width`` words, split at ASCII white space
    and with A-Z in lower case; a shorter text is a single run. Two texts are
    linked if the intersection of their sets is at least ``similarity``, in whole
    percent, of the union. ``component_id`` is the smallest ``doc_id`` that links
    lead to. Null, empty and blank texts have no links and stand for themselves,
    as do rows without an id. Rows with equal ids count as one document.
    """
    spark = docs.sparkSession
    save = lambda df, name: materialize(df, new_scratch_folder(spark, name))
    sketches = save(_sketches(docs, width), "sketches")
    with_text = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = save(with_text.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")), "classes")
    chosen = save(with_text.withColumnRenamed("doc_id", "id").join(classes.select("id", "digest"), ["id", "digest"],
                                                                   "left_semi"), "class-sketches")

    members = chosen.select("id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = save(attach(members, save(shared, "shared-buckets"), "bucket", "n"), "members")
    sets = save(_shingle_sets(docs, members.select("id").distinct(), width).dropDuplicates(["id"]), "shingle-sets")
    signatures = chosen.select("id", "n_shingles", "signature").dropDuplicates(["id"])

    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    hubs = (members.join(company, "id").groupBy("bucket", "n")
            .agg(F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("hub"))
            .select("bucket", "n", (-F.col("hub.id")).alias("hub")))
    pairs = save(attach(members.drop("n"), save(hubs, "hubs"), "bucket", "n").where("hub <> id")
                 .select("hub", "id").distinct(), "pairs")
    hot = save(_hot_hubs(pairs), "hot-hubs")
    links = save(_confirmed(pairs.toDF("a", "b"), signatures, sets, similarity, hot), "links")
    groups = components(links)
    of_hub = groups.toDF("hub", "hub_component")
    component = F.coalesce("component", "id")
    around = (lookup_join(pairs.join(groups, "id", "left"), "hub", of_hub, "hub", hot, "left")
              .select("hub", "id", component.alias("component"),
                      (component != F.coalesce("hub_component", "hub")).alias("apart")))
    more = save(_links_around_hubs(save(around, "around-hubs"), sets, similarity, hot), "more-links")
    groups = components(links.unionByName(more))

    named = save(classes.join(groups, "id", "left")
                 .select("digest", "n", F.coalesce("component", "id").alias("component_id")), "named-classes")
    alone = sketches.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return attach(with_text, named, "digest", "n").select(columns).unionByName(alone.select(columns))


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group; rows without an id stay."""
    dropped = near_duplicates(docs, width, similarity).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
