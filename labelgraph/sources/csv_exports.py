"""Vertex and edge lists exported as CSV text.

Exports arrive either as files (read with Spark's CSV reader) or as a table of
lines ``(file, line_no, line)``. In both cases line 1 of every file is a header
and is skipped, empty lines are skipped, the first field is the id (the
source for edges) and the second the name (the destination); later fields are
ignored. Ids are 64-bit integers with surrounding white space ignored, and a
line whose id is missing or not an integer fails the job with the file and
line number in the message: silently dropping edges would change every
community downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_WHITESPACE_EDGES = r"^\s+|\s+$"


def stripped(col: Column) -> Column:
    """The text with leading and trailing white space (including CR) removed."""
    return F.regexp_replace(col, _WHITESPACE_EDGES, "")


def is_integer_text(col: Column) -> Column:
    return col.isNotNull() & col.rlike(_INTEGER)


def checked_id(text: Column, what: str, where: Column) -> Column:
    """``text`` as a bigint, raising an error that names ``where`` if it is not one."""
    return F.when(is_integer_text(text), text.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"non-integer {what} at "), where, F.lit(": "),
                               F.coalesce(text, F.lit("<missing>")))).cast("bigint"))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header (line 1) and empty lines."""
    return lines.where((F.col("line_no") != 1) & (stripped(F.col("line")) != ""))


def _location() -> Column:
    return F.concat_ws(":", F.col("file"), F.col("line_no").cast("string"))


def edge_line_fields(lines: DataFrame) -> DataFrame:
    """``(file, line_no, src_text, dst_text)`` from data lines split on commas."""
    parts = F.split(F.col("line"), ",")
    return _data_lines(lines).select(
        "file", "line_no",
        stripped(F.get(parts, 0)).alias("src_text"),
        stripped(F.get(parts, 1)).alias("dst_text"))


def quoted_edge_line_fields(lines: DataFrame) -> DataFrame:
    """``(file, line_no, src_text, dst_text)`` from data lines that follow CSV quoting."""
    parsed = _data_lines(lines).select("file", "line_no", F.from_csv(
        F.col("line"), "src string, dst string",
        _CSV_OPTIONS | {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}).alias("r"))
    return parsed.select("file", "line_no", stripped(F.col("r.src")).alias("src_text"),
                         stripped(F.col("r.dst")).alias("dst_text"))


def parse_edge_lines(lines: DataFrame, keep_location: bool = False, quoted: bool = False) -> DataFrame:
    """``(src, dst)`` per data line; repeats and self-loops stay.

    With ``keep_location`` the ``file`` and ``line_no`` columns are kept too.
    Lines are split at commas, or by the rules of CSV quoting if ``quoted``.
    """
    fields = quoted_edge_line_fields(lines) if quoted else edge_line_fields(lines)
    where = _location()
    cols = ["file", "line_no"] if keep_location else []
    return fields.select(*cols,
                         checked_id(F.col("src_text"), "source id", where).alias("src"),
                         checked_id(F.col("dst_text"), "destination id", where).alias("dst"))


def split_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed edge lines and the lines whose ids do not parse, set aside.

    Returns ``(good(file, line_no, src, dst), bad(file, line_no, line))``.
    """
    parts = F.split(F.col("line"), ",")
    data = _data_lines(lines).select(
        "file", "line_no", "line",
        stripped(F.get(parts, 0)).alias("src_text"),
        stripped(F.get(parts, 1)).alias("dst_text"))
    # An id may look like an integer and still not fit 64 bits.
    ids = [F.when(is_integer_text(F.col(c)), F.col(c).try_cast("bigint")) for c in ("src_text", "dst_text")]
    ok = ids[0].isNotNull() & ids[1].isNotNull()
    good = data.where(ok).select("file", "line_no",
                                 ids[0].alias("src"), ids[1].alias("dst"))
    bad = data.where(~ok).select("file", "line_no", "line")
    return good, bad


_VERTEX_SCHEMA = "id string, name string"
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """``(id, name)`` per data line, following CSV quoting.

    A quoted field may hold commas, and a doubled quote inside it is one
    quote. The name is kept exactly as written after unquoting; an empty or
    missing name is null.
    """
    parsed = _data_lines(lines).select(
        "file", "line_no", F.from_csv(F.col("line"), _VERTEX_SCHEMA, _CSV_OPTIONS).alias("r"))
    return parsed.select(
        checked_id(stripped(F.col("r.id")), "vertex id", _location()).alias("id"),
        F.when(F.col("r.name") == "", F.lit(None)).otherwise(F.col("r.name")).alias("name"))


def read_vertex_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``(id, name)`` from CSV files: column 0 is the id, column 1 the name.

    Columns are taken by position, so wider files work; Spark's CSV rules
    apply (quoting, one header per file when ``header``).
    """
    raw = spark.read.option("header", header).option("escape", '"').csv(path)
    cols = raw.columns
    if len(cols) < 2:
        raise ValueError(f"vertex file {path} needs at least two columns")
    return raw.toDF(*map(str, range(len(cols)))).select(
        checked_id(stripped(F.col("0")), "vertex id", F.input_file_name()).alias("id"),
        F.col("1").alias("name"))


def read_edge_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``(src, dst)`` from CSV files: column 0 is the source, column 1 the destination."""
    raw = spark.read.option("header", header).csv(path)
    cols = raw.columns
    if len(cols) < 2:
        raise ValueError(f"edge file {path} needs at least two columns")
    where = F.input_file_name()
    return raw.toDF(*map(str, range(len(cols)))).select(
        checked_id(stripped(F.col("0")), "source id", where).alias("src"),
        checked_id(stripped(F.col("1")), "destination id", where).alias("dst"))
