"""Token ids as compact files: frequency-ranked, byte-aligned and variable in length.

A file holds blocks of whole documents in ascending id order. Within a block
the most frequent token has rank 0, the next rank 1 and so on, so most ids take
a single byte. Two bits for each id, four ids to a control byte, say how many
bytes it takes. They stand apart from the data, so numpy decodes a block with
table lookups and no loop. A block brings its own rank table and can be read
without any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgraph.llm.word_tokens import encode_texts, text_runs

#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 20

BLOCKS = pa.schema([
    ("shard", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
BLOCKS_DDL = ("shard int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
              "ranked binary, control binary, data binary")

#: For each control byte, the number of bytes of each of its four ids.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency, the control bytes and the data bytes."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[ranked] = np.arange(len(ranked), dtype="<u4")
    ranks = rank_of[ids]
    # No id takes more bytes than the last rank does.
    most = max(1, -(-(len(ranked) - 1).bit_length() // 8)) if len(ranked) else 1
    extra = np.zeros(len(ids), np.uint8)
    for width in range(1, most):
        extra += ranks >= 1 << 8 * width
    fours = np.concatenate([extra, np.zeros(-len(ids) % 4, np.uint8)]).reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[:, :most][np.arange(most, dtype=np.uint8) <= extra[:, None]]
    return ranked.tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_block(n_ids: int, ranked: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ids that ``encode_block`` was given."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n_ids]
    starts = np.cumsum(widths, dtype=np.int64) - widths
    octets = np.frombuffer(data, np.uint8)
    ranks = octets[starts].astype(np.uint32)
    for more in range(1, int(widths.max(initial=1))):
        wide = np.flatnonzero(widths > more)
        ranks[wide] |= octets[starts[wide] + more].astype(np.uint32) << np.uint32(8 * more)
    return np.frombuffer(ranked, "<u4")[ranks]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every row of ``docs(doc_id, text)`` and write its ids, with ``end_id`` after each, to ``folder``.

    Rows are range-partitioned and sorted by ``doc_id``, so the files of
    ``folder`` in order hold the documents in ascending order; a null id comes
    first, and rows with equal ids follow each other by their text. A null text
    is empty and has only the end id. The write fails if ``folder`` exists.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = dict(zip(BLOCKS.names, [shard, before, len(ids), doc_ids, [len(x) for x in held],
                                          *encode_block(ids)], strict=True))
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for run, texts in text_runs(batch):
                doc_ids += run["doc_id"].to_pylist()
                held += encode_texts(tokenizer, texts, end_id)
                if (size := sum(map(len, held))) >= BLOCK_IDS:
                    yield block()
                    before, doc_ids, held = before + size, [], []
        if held:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCKS_DDL).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in ``folder``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers, and
    ``start`` counts the ids of all documents before this one.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["n_ids"], row["ranked"], row["control"], row["data"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["ids_before"] + starts, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], ["shard", "doc_id", "start_in_shard", "ids"])

    blocks = spark.read.schema(BLOCKS_DDL).parquet(folder)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each task of the write, however many documents there are.
    shards = totals.select("shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("base"))
    return (blocks.mapInArrow(decode, "shard int, doc_id bigint, start_in_shard bigint, ids binary")
            .join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("base") + F.col("start_in_shard")).alias("start"), "ids"))
