"""Where jobs that write tables put them when the caller names no location.

Written tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or under the SQL warehouse folder when no
checkpoint folder is configured.  Each call gets a fresh sub-folder, so
concurrent or repeated runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables and checkpoints.

    On a cluster without ``spark.checkpoint.dir``, a local warehouse folder is
    refused: each machine would write to its own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
        local = configured.startswith(("file:", "/"))
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share; "
                f"{configured} is on each machine's own disk"
            )
    return configured.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`shared_root` for one run of ``name``."""
    return f"{shared_root(spark)}/plandesk/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder when none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/plandesk/checkpoints")
