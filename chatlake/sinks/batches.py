"""Results of micro-batches, each written as a whole and read once.

A batch that fails between two writes is run again with the same input. Each
attempt writes a version of its own under ``<root>/batch=<id>``; readers take the
newest complete one, so an interrupted or repeated attempt changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlake.sinks.versions import file_system, latest_version, new_version_path


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows that micro-batch ``batch_id`` gives."""
    rows.write.parquet(new_version_path(f"{root}/batch={batch_id:012d}"))


def read_batches(spark: SparkSession, root: str, schema: StructType | str, after: int = -1) -> DataFrame:
    """The rows of all batches with an id above ``after``."""
    fs, folder = file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    later = [n for n in names if n.startswith("batch=") and int(n.removeprefix("batch=")) > after]
    paths = [path for n in later if (path := latest_version(spark, f"{root}/{n}"))]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
