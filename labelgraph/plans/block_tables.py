"""Per-vertex state that is updated block by block.

Each block has a table of its own, written as Parquet, so an update writes only
the rows it changes and other blocks are read as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgraph.session import materialize, remove_own_folder


class BlockTables:
    """The newest table of every block, under ``folder``.

    ``first`` holds the initial state with an ``id`` column, and ``block_of``
    gives an id's block. A table is deleted once its successor is complete,
    unless :meth:`snapshot` returned it.
    """

    def __init__(self, first: DataFrame, blocks: int, block_of: Callable[[Column], Column], folder: str):
        self._spark = first.sparkSession
        self._folder = folder
        self._paths: list[str | None] = [None] * blocks
        self._kept: set[str] = set()
        if blocks == 1:
            self._parts = [first]
        else:
            written = materialize(first.withColumn("blk", block_of(F.col("id"))), f"{folder}/first")
            self._parts = [written.where(F.col("blk") == b).drop("blk") for b in range(blocks)]

    def block(self, number: int) -> DataFrame:
        return self._parts[number]

    def all(self) -> DataFrame:
        whole = self._parts[0]
        for part in self._parts[1:]:
            whole = whole.unionByName(part)
        return whole

    def replace(self, number: int, step: int, updated: DataFrame) -> None:
        """Write ``updated`` as the block's table after ``step``."""
        path = f"{self._folder}/step={step:06d}-block={number}"
        self._parts[number] = materialize(updated, path)
        old, self._paths[number] = self._paths[number], path
        if old is not None and old not in self._kept:
            remove_own_folder(self._spark, old)

    def snapshot(self) -> DataFrame:
        """The present state; its tables are kept."""
        self._kept.update(path for path in self._paths if path is not None)
        return self.all()
