"""Structured Streaming jobs that keep graph tables current as rows arrive.

Each job reads a table as a stream of appended Parquet files, keeps its state
in a checkpoint folder and writes to an exactly-once sink, so a stopped job
restarted with the same folders neither loses nor double-counts a row. The
``run_*`` helpers process everything available now and return the sink's
table as a batch DataFrame.

* :func:`running_degrees` - a stateful aggregation in update mode; every
  micro-batch writes the changed rows to its own ``batch_id=N`` folder
  (rewritten whole if the batch is replayed), and the current table is the
  latest row per id.
* :func:`incremental_vertices` - streaming de-duplication of endpoint ids,
  joined to a static name table and appended to a Parquet sink, so each new
  vertex is written once.
* :func:`parsed_edge_lines` - header and blank lines dropped, ids parsed;
  lines whose ids do not parse go to a separate sink instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelgraph.graph import DEFAULT_NAME
from labelgraph.sources.csv_exports import split_edge_lines


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` appearing in ``folder``: ``name.parquet`` or
    ``name-*.parquet``, each a single file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def degree_deltas(follows: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` running totals of a follows stream."""
    ends = follows.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                  F.sum("o").cast("bigint").alias("out_degree"))


def running_degrees(follows: DataFrame, out_folder: str, checkpoint: str) -> StreamingQuery:
    """Start the running-degree query; changed rows land in ``out_folder``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("degree", F.col("in_degree") + F.col("out_degree"))
         .write.mode("overwrite").parquet(f"{out_folder}/batch_id={batch_id}"))

    return (degree_deltas(follows).writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_degrees(spark: SparkSession, out_folder: str) -> DataFrame:
    """The degree table as of the last committed batch: the latest row per id."""
    changes = spark.read.parquet(out_folder)
    latest = changes.groupBy("id").agg(F.max_by(
        F.struct("in_degree", "out_degree", "degree"), F.col("batch_id")).alias("d"))
    return latest.select("id", "d.in_degree", "d.out_degree", "d.degree")


def incremental_vertices(follows: DataFrame, names: DataFrame, out_folder: str,
                         checkpoint: str) -> StreamingQuery:
    """Start the vertex-table query: each new endpoint id is appended once."""
    ids = (follows.select(F.explode(F.array("src", "dst")).alias("id"))
           .dropDuplicates(["id"]))
    named = (ids.join(names.select("id", "name"), "id", "left")
             .select("id", F.coalesce("name", F.lit(DEFAULT_NAME)).alias("name")))
    return (named.writeStream.outputMode("append").format("parquet")
            .option("path", out_folder)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def parsed_edge_lines(lines: DataFrame, out_folder: str, rejected_folder: str,
                      checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the edge-line parsing queries: parsed rows and set-aside lines."""
    good, bad = split_edge_lines(lines)
    q_good = (good.writeStream.outputMode("append").format("parquet")
              .option("path", out_folder)
              .option("checkpointLocation", f"{checkpoint}/parsed")
              .trigger(availableNow=True).start())
    q_bad = (bad.writeStream.outputMode("append").format("parquet")
             .option("path", rejected_folder)
             .option("checkpointLocation", f"{checkpoint}/rejected")
             .trigger(availableNow=True).start())
    return q_good, q_bad


def run_degrees(spark: SparkSession, source: str, out_folder: str, checkpoint: str,
                schema, name: str = "follows") -> DataFrame:
    """Process all follows files available in ``source``; return current degrees."""
    query = running_degrees(table_stream(spark, source, name, schema), out_folder, checkpoint)
    query.awaitTermination()
    return current_degrees(spark, out_folder)


def run_vertices(spark: SparkSession, source: str, names: DataFrame, out_folder: str,
                 checkpoint: str, schema, name: str = "follows") -> DataFrame:
    """Process all follows files available in ``source``; return the vertex table."""
    query = incremental_vertices(table_stream(spark, source, name, schema), names, out_folder, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(out_folder)


def run_edge_lines(spark: SparkSession, source: str, out_folder: str, rejected_folder: str,
                   checkpoint: str, schema, name: str = "edge_lines") -> DataFrame:
    """Process all edge-line files available in ``source``; return the parsed rows."""
    for query in parsed_edge_lines(table_stream(spark, source, name, schema),
                                   out_folder, rejected_folder, checkpoint):
        query.awaitTermination()
    return spark.read.parquet(out_folder)
