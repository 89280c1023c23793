"""How quality filters interact: what each removes alone, after others, and on average.

Every text is scanned once, and the filters it fails are noted as bits. From
then on only counts of texts by bits are needed, so all orders of the filters
are worked out from one small table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgraph.llm.text_scan import CAPITALS, CHARS, DISTINCT, SYMBOLS, WORDS, WordTable, scan_texts

#: Each filter's letter, by bit: few words, repeated words, capitals, symbols, repeated text.
FILTERS = "ABCDE"
REPEATED_TEXT = 1 << FILTERS.index("E")
#: Any number that all orders' positions divide: 5! orders.
ORDERS = 120


def failed_text_filters(counts: np.ndarray, least_words: int, least_distinct: int, most_capitals: int) -> np.ndarray:
    """The bits of the filters A to D that texts with these counts fail."""
    return ((counts[:, WORDS] < least_words)
            | (100 * counts[:, DISTINCT] < least_distinct * counts[:, WORDS]) << 1
            | (100 * counts[:, CAPITALS] > most_capitals * counts[:, CHARS]) << 2
            | (counts[:, SYMBOLS] > 0) << 3)


def failed_filters(docs: DataFrame, labels: DataFrame, part: str, least_words: int, least_distinct: int,
                   most_capitals: int) -> DataFrame:
    """``(part, bits, good, toxic, n)``: how many documents of each kind fail exactly the filters in ``bits``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable()
        for batch in batches:
            bits = failed_text_filters(scan_texts(batch["text"], table), least_words, least_distinct, most_capitals)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["digest"], pa.array(bits, pa.int32())],
                                             ["doc_id", "part", "digest", "bits"])

    scanned = (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text",
                           F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
               .mapInArrow(scan, "doc_id bigint, part string, digest binary, bits int"))
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"))
    kind = ["part", "bits", "good", "toxic"]
    rows = scanned.join(judged, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Texts are counted by kind first, so that a text with very many copies leaves few rows.
    same = (rows.groupBy("digest", "doc_id", *kind).agg(F.count("*").alias("n"))
            .groupBy("digest", *kind).agg(
                F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("without_id"),
                F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")))
    first_id = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = (F.coalesce("without_id", F.lit(0))
                 + F.when(F.col("first.doc_id") == first_id, F.col("first.n")).otherwise(0))
    same = same.withColumn("originals", originals)
    return (same.select("part", "good", "toxic", F.explode(F.array(
                F.struct("bits", F.col("originals").alias("n")),
                F.struct(F.col("bits").bitwiseOR(F.lit(REPEATED_TEXT)).alias("bits"),
                         (F.col("n") - F.col("originals")).alias("n")))).alias("x"))
            .groupBy("part", F.col("x.bits").alias("bits"), "good", "toxic").agg(F.sum("x.n").alias("n")))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", least_words: int = 200,
                  least_distinct: int = 50, most_capitals: int = 3) -> DataFrame:
    """One row for each value of ``part``, order of the filters and step in it.

    Filters, by letter: A removes texts of fewer than ``least_words`` words; B
    those with fewer than ``least_distinct`` % distinct words; C those with more
    than ``most_capitals`` % capitals A-Z; D those with any of ``#$%&*|``; E those
    that a document with a smaller ``doc_id`` has too, removed or not.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels(doc_id, quality,
    toxic)`` marks some of them. Counts at each step: ``kept`` after it,
    ``removed`` by it, ``redundant`` (fail it, but are gone already),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed by it, with quality or toxic 1) and ``shapley`` (removed by this
    filter, summed over all 120 orders).

    A null text is empty, and a null ``part`` an empty string. A row without id
    repeats no text and has no label. Rows with equal ids count as often as
    they are there and don't repeat each other. If a document has several
    labels, one with 1 is enough. Without documents there are no rows.
    """
    spark = docs.sparkSession
    kinds = failed_filters(docs, labels, part, least_words, least_distinct, most_capitals)
    steps = [("".join(order), step + 1, sum(1 << FILTERS.index(f) for f in order[:step]), 1 << FILTERS.index(order[step]))
             for order in permutations(FILTERS) for step in range(len(FILTERS))]
    steps = spark.createDataFrame(steps, "filter_order string, step int, before int, own int")
    # A step's counts depend on which filters came before it, but not on their order.
    asked = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(own).alias("own"))
                      for own in (1 << i for i in range(len(FILTERS)))
                      for before in range(1 << len(FILTERS)) if not before & own])
    bits, before, own = F.col("bits"), F.col("before"), F.col("own")
    fails, gone = bits.bitwiseAND(own) != 0, bits.bitwiseAND(before) != 0
    total = lambda condition, times=1: F.coalesce(F.sum(F.when(condition, F.col("n") * times)), F.lit(0)).cast("long")
    counts = (kinds.select("*", F.explode(asked).alias("asked")).select("*", "asked.*")
              .groupBy("part", "before", "own").agg(
                  total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
                  total(fails & gone).alias("redundant"), total(bits == own).alias("unique_fails"),
                  total(fails & ~gone & F.col("good")).alias("good_lost"),
                  total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
                  # Each filter that a text fails comes first of them in equally many orders.
                  total(fails, F.expr(f"{ORDERS} div greatest(bit_count(bits), 1)")).alias("shapley")))
    return counts.join(F.broadcast(steps), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
