"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the next stage's
documents. Its result is written as Parquet and read again, so when an executor
is lost only tasks of the present stage run again. A new call starts from the
beginning.

A null text counts as empty, and rows without an id pass all filters. Rows with
equal ids stay or go together. Without documents every stage returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.llm.decontamination import drop_leaked
from labelgraph.llm.jobs import END_ID, TOXIC, tokenizer_file, training_labels
from labelgraph.llm.line_dedup import drop_repeated_lines
from labelgraph.llm.near_duplicates import drop_near_duplicates
from labelgraph.llm.packing import pack_documents
from labelgraph.llm.toxicity import drop_toxic
from labelgraph.session import materialize, new_scratch_folder
from labelgraph.sources.tables import table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, training_labels(spark, folder), TOXIC).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that earlier ones have; ``n_chars`` is counted anew."""
    cleaned = drop_repeated_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[made.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal ones."""
    return drop_near_duplicates(docs).select(docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold a benchmark item."""
    return drop_leaked(docs, table(spark, folder, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), new_scratch_folder(spark, name.replace(" ", "-")))
    return docs
