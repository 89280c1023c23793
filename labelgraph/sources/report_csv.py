"""The run-report CSV: one header-less line per run, appended to a folder.

Fields, in order: algorithm, steps, simplified, separability max/min/mean/
median, density max/min/mean/median, modularity, communities, r. Booleans are
``true``/``false``; doubles are decimal text, very small ones with an exponent; ``X`` marks a field that
does not apply (metrics of an overlapping run, r of a disjoint one) and an
empty field one that was not requested. Appending adds new part files and
never rewrites lines already in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.functions.numeric import decimal_text

REPORT_METRICS = [
    "separability_max", "separability_min", "separability_avg", "separability_median",
    "density_max", "density_min", "density_avg", "density_median", "modularity",
]

NOT_APPLICABLE = "X"


def report_lines(report: DataFrame) -> DataFrame:
    """``(line)``: the CSV text of each report row."""
    overlapping = F.col("algorithm") == "SLPA"
    metric_fields = [
        F.when(overlapping, F.lit(NOT_APPLICABLE)).otherwise(F.coalesce(decimal_text(F.col(c)), F.lit("")))
        for c in REPORT_METRICS]
    fields = [
        F.col("algorithm"),
        F.col("steps").cast("string"),
        F.when(F.col("simplified"), F.lit("true")).otherwise(F.lit("false")),
        *metric_fields,
        F.coalesce(F.col("communities").cast("string"), F.lit("")),
        F.when(overlapping, F.coalesce(decimal_text(F.col("r")), F.lit(""))).otherwise(F.lit(NOT_APPLICABLE)),
    ]
    return report.select(F.concat_ws(",", *fields).alias("line"))


def append_report(report: DataFrame, folder: str) -> DataFrame:
    """Append the report rows to ``folder`` and return all of its lines."""
    report_lines(report).coalesce(1).write.mode("append").text(folder)
    return report.sparkSession.read.text(folder).select(F.col("value").alias("line"))
