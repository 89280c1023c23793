"""Column expressions and joins that several corpus operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many keys hold more than their share of the rows.
MOST_HOT_KEYS = 1024


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def attach(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """Add the columns of ``values`` to all ``rows`` with the same ``key``.

    ``values`` has one row for each key, and ``count`` says how many of ``rows``
    have it. Keys with more than 1/1024 of all rows, of which there are fewer
    than 1024, are broadcast, so their rows stay where they are. Other rows
    meet their values in a shuffle. Both tables are read more than once.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * MOST_HOT_KEYS > total
    hot = F.broadcast(values.where(is_hot))
    others = rows.join(hot.select(key), key, "left_anti").join(values.where(~is_hot), key)
    return others.unionByName(rows.join(hot, key))
