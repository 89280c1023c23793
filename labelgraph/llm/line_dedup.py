"""Dropping lines that earlier documents already hold.

Only hashes of lines are shuffled. They are range-partitioned and sorted by
document and position, and one pass over each range streams out what is not a
first occurrence. Each document gets back a bitmap of the lines it loses,
compressed to runs, and applies it to its own text.

A line that very many documents share is split into slices by document. The
first document of each slice goes on to a second, small pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgraph.llm.columns import ascii_lower
from labelgraph.session import materialize, new_scratch_folder

#: What is stripped from both ends of a line before lines are compared.
BLANKS = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    """The text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _version(text: Column) -> Column:
    """Tells apart rows that share a ``doc_id`` but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _later_documents(lines: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split rows with equal ``keys`` into those of the smallest ``doc_id`` and all others."""
    in_order = Window.partitionBy(*keys).orderBy("doc_id", "position")
    marked = lines.repartitionByRange(*keys).withColumn("first_id", F.first("doc_id").over(in_order))
    is_first = F.col("doc_id") == F.col("first_id")
    return marked.where(is_first).drop("first_id"), marked.where(~is_first).drop("first_id")


def repeated_line_runs(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``(doc_id, version, runs)`` for every document that loses lines.

    ``runs`` is the run-length form of the document's bitmap of dropped lines:
    an array of ``(first, last)`` positions in ascending order, counted from 0.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", _version(F.col("text")).alias("version"),
                     F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
             .where(F.length(key) >= least_chars)
             .select(F.unhex(F.md5(key)).alias("line_hash"), F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"),
                     "doc_id", "version", "position"))
    # Range partitioning samples its input, so the texts are taken apart once and their hashes written.
    lines = materialize(lines, new_scratch_folder(spark, "line-hashes"))
    firsts, later = _later_documents(lines, "line_hash", "slice")
    firsts = materialize(firsts, new_scratch_folder(spark, "first-lines"))
    _, later_slices = _later_documents(firsts, "line_hash")

    at = F.col("positions")
    starts = F.filter(at, lambda p, i: (i == 0) | (F.get(at, i - 1) != p - 1))
    ends = F.filter(at, lambda p, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != p + 1))
    return (later.unionByName(later_slices).groupBy("doc_id", "version")
            .agg(F.array_sort(F.collect_set("position")).alias("positions"))
            .select("doc_id", "version", F.arrays_zip(starts.alias("first"), ends.alias("last")).alias("runs")))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` already has.

    Lines are compared without blanks at their ends and with A-Z in lower case.
    Lines with fewer than ``least_chars`` characters then always stay. Within a
    document a line may repeat.

    All rows and columns come back, with ``text`` replaced (null becomes empty)
    and ``n_lines`` (before dropping) and ``n_dropped`` added or replaced. Rows
    with equal ids count as one document. A row without id keeps all its lines
    and takes none from others.
    """
    runs = repeated_line_runs(docs, least_chars)
    # Both sides hold a single struct, so no column of docs can clash with another name.
    joined = docs.select(F.struct("*").alias("doc")).join(
        runs.select(F.struct("*").alias("lost")),
        (F.col("doc.doc_id") == F.col("lost.doc_id")) & (_version(F.col("doc.text")) == F.col("lost.version")), "left")
    lines, dropped = lines_of(F.col("doc.text")), F.coalesce(F.col("lost.runs"), F.array())
    # What stays lies between the runs: after run i - 1 and before run i.
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1)["last"] + 1)
    stop = lambda i: F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i)["first"])
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)),
                                 lambda i: F.slice(lines, start(i) + 1, stop(i) - start(i))))
    lost = F.aggregate(dropped, F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    text = F.when(F.col("lost").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    made = {"text": text, "n_lines": F.size(lines).cast("long"), "n_dropped": lost.cast("long")}
    old = [made.pop(name).alias(name) if name in made else F.col("doc").getField(name).alias(name) for name in docs.columns]
    return joined.select(*old, *[column.alias(name) for name, column in made.items()])
