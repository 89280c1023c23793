"""Parallel edges, held as distinct pairs with a count.

Joins and shuffles run on distinct pairs, so an edge repeated any number of
times costs one row there. Jobs that return every copy expand them last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one row that a single task writes out in one go.
COPIES_PER_PIECE = 1 << 16


def distinct_pairs(edges: DataFrame) -> DataFrame:
    """``(src, dst, copies)``: each directed pair once."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def often_repeated(rows: DataFrame, copies_per_piece: int = COPIES_PER_PIECE, usual: int = 8) -> bool:
    """Whether some row has more ``copies`` than a piece holds, or the average row more than ``usual``."""
    most, average = rows.agg(F.max("copies"), F.avg("copies")).first()
    return most is not None and (most > copies_per_piece or average > usual)


def repeat_copies(rows: DataFrame, number: str | None = None,
                  copies_per_piece: int = COPIES_PER_PIECE, spread: bool = True) -> DataFrame:
    """Each row as often as its ``copies`` says; that column is dropped.

    A row with very many copies is cut into pieces that many tasks expand.
    ``number`` names a column for the copy's number, counting from 1. Without
    ``spread``, which suits rows that are not :func:`often_repeated`, each task
    writes out the rows it has, and nothing is shuffled.
    """
    if not spread:
        name = number or "_number"
        repeated = rows.withColumn(name, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
        return repeated.drop("copies", "_number")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_piece = F.floor((F.col("copies") - 1) / F.lit(copies_per_piece))
    # A given task count keeps Spark from merging partitions that are small only until they are expanded.
    pieces = (rows.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last_piece)))
              .repartition(tasks, "src", "dst", "_piece"))
    first = F.col("_piece") * F.lit(copies_per_piece) + 1
    last = F.least(F.col("copies"), first + F.lit(copies_per_piece - 1))
    expanded = pieces.withColumn(number or "_number", F.explode(F.sequence(first, last)))
    return expanded.drop("copies", "_piece", "_number")
