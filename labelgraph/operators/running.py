"""Running sums over ordered groups without putting a whole group in one task.

A window ``partitionBy(key).orderBy(x)`` sends each group to a single task,
so one giant group (a community holding most vertices, a hub's label list)
becomes one straggler. We compute the same running sum in two levels:

1. range-partition the rows by group and order, and write them once with
   their partition number, so a giant group spans many ranges;
2. per ``(keys, range)``, a window gives the running sum inside the range, and
   a second window over the per-range totals, at most one row per group and
   range, gives the offset contributed by earlier ranges.

The running sum is the offset plus the sum inside the range. The result is
exact and does not depend on where the ranges are cut. The rows are written
because two evaluations of a range partitioning may cut at different places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgraph.session import materialize, new_scratch_folder


def exclusive_running_sum(df: DataFrame, keys: list[str], order: str | list[str], value: str,
                          out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same ``keys``.

    Rows are ordered by ``order`` (a column name or a list of them), which
    must be unique within ``keys``; the first row of each group gets 0.
    ``ranges`` sets the number of ranges; Spark chooses it by default.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    cut = [*keys, *order_cols]
    ranged = df.repartitionByRange(ranges, *cut) if ranges else df.repartitionByRange(*cut)
    rows = materialize(ranged.withColumn("_range", F.spark_partition_id()),
                       new_scratch_folder(df.sparkSession, "ranges"))
    earlier_ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys, "_range").agg(F.sum(value).alias("_total"))
               .select(*keys, "_range",
                       F.coalesce(F.sum("_total").over(earlier_ranges), F.lit(0)).alias("_offset")))
    earlier_rows = Window.partitionBy(*keys, "_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
    return (local.join(offsets, [*keys, "_range"])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_range", "_offset", "_local"))
