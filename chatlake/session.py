"""Session helpers: the shared work folder and per-run output locations.

Jobs that write (ingest, compaction, catalog versions, stream checkpoints)
place their output under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a single-machine
(``local``) session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the
    folder set with ``SparkContext.setCheckpointDir``. When neither is set, a
    ``local`` session gets a fresh folder; any other session raises, because
    writing jobs need a location every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        # A single-machine session: every task runs in this process, so a
        # fresh local folder is shared by all of them.
        folder = tempfile.mkdtemp(prefix="chatlake-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by all "
        "executors before running jobs that write"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/chatlake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
