"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced
to one row per digest and anti-joined with it; bucketing lets Spark do this by
sort-merge without moving the index. What is new is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.llm.columns import ascii_lower, attach
from labelgraph.session import materialize, new_scratch_folder


class DigestIndex:
    """The digests of all texts seen so far, each with the id of the document that stays.

    ``folder`` outlives the session: an index opened on the same folder, with
    the same number of buckets, goes on where the last one stopped.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'""")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, candidates: DataFrame) -> None:
        """Append those of ``candidates(digest, keep_id)``, one row per digest, that the index lacks."""
        new = candidates.join(self.table().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").select("digest", "keep_id").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate_exact(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Find the rows of ``docs(doc_id, text)`` whose text occurred before, and add the others to the index.

    Texts are equal if they are identical once A-Z is in lower case; null counts
    as the empty text. A text that the index knows keeps the document named
    there. Of equal new texts, the row with the largest ``doc_id`` stays.

    Returns for every row ``doc_id``, ``keep_id``, ``group_size`` (rows of
    ``docs`` with this text), ``kept`` and ``digest`` (SHA-256, binary). Rows
    repeated with the same id and text are all marked alike. A null id stays
    only where no equal text has an id, and then ``keep_id`` is null.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = materialize(docs.select("doc_id", F.unhex(F.sha2(ascii_lower(text), 256)).alias("digest")),
                          new_scratch_folder(spark, "digests"))
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append_new(groups.select("digest", "keep_id"))
    kept = materialize(groups.drop("keep_id").join(index.table(), "digest"), new_scratch_folder(spark, "kept"))
    return (attach(digests, kept, "digest", "group_size")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "digest"))
