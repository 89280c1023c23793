"""Small tables and folders that several tests use."""

from __future__ import annotations

import os


def data_folder(name: str) -> str:
    """One of the table folders in the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def edges_df(spark, pairs):
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "src bigint, dst bigint")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
