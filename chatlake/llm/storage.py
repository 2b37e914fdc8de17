"""Intermediate tables in the shared folder, so that no work hangs on one executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before. The table also has a known size, which lets Spark decide
    whether a later join can broadcast it.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
