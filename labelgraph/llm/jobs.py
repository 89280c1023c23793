"""Ready-made corpus jobs: functions of a session and a folder with the tables.

The folder holds ``documents(doc_id, text, lang, source, n_chars)``,
``labels(doc_id, quality, toxic)``, ``benchmark(item_id, text)`` and
``pages(page_id, url, html)`` as Parquet. Tokenizer files are looked up in the
folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.llm.decontamination import find_leaks
from labelgraph.llm.digest_index import DigestIndex, deduplicate_exact
from labelgraph.llm.filter_audit import audit_filters
from labelgraph.llm.line_dedup import drop_repeated_lines
from labelgraph.llm.merkle import folded_root, merkle_manifest, row_digest
from labelgraph.llm.near_duplicates import near_duplicates
from labelgraph.llm.packing import pack_documents
from labelgraph.llm.page_text import main_text
from labelgraph.llm.token_counts import token_counts
from labelgraph.llm.token_files import read_token_files, write_token_files
from labelgraph.llm.toxicity import score_toxicity
from labelgraph.session import new_scratch_folder
from labelgraph.sources.tables import table

#: Texts that score at least this much are taken for toxic.
TOXIC = 0.7
#: The id that ends each document in packed sequences and token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are kept for measuring accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with the labelled examples that speak for it."""
    scores = score_toxicity(table(spark, folder, "documents"), training_labels(spark, folder))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, loaded into a new digest index."""
    place = new_scratch_folder(spark, "digest-index")
    index = DigestIndex(spark, place.rsplit("/", 1)[-1].replace("-", "_"), place)
    found = deduplicate_exact(table(spark, folder, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    found = near_duplicates(table(spark, folder, "documents"), width=2, similarity=0.8)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because an earlier one has them, and a digest of what stays."""
    cleaned = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    counts = token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back where each one lies, with a checksum of its ids."""
    place = new_scratch_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), place, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, place).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    leaks = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "longest", "passages")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, and how many blocks its site's template took up."""
    texts = main_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def checked_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents, then check each against it after ``n_chars`` of one in seven was changed."""
    docs = table(spark, folder, "documents")
    digest = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    is_changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    # A null id has no checksum, and its row isn't changed.
    docs = docs.withColumn("found", F.when(is_changed, digest(F.col("n_chars") + 1)))
    manifest = merkle_manifest(docs, F.col("lang"), "doc_id", digest(F.col("n_chars")), carry=("found",))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(F.transform("proof", lambda step: F.substr(step, F.lit(2))), ""), 256).alias("proof_sha256"),
        folded_root(F.coalesce("found", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))
