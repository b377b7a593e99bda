"""Session set-up and the shared work folder.

Jobs that write intermediate tables, exports, streaming checkpoints or merge
state put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be on shared storage. A fresh sub-folder is taken for every run, so
nothing is ever cleared or overwritten by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set.

    Read from ``spark.checkpoint.dir`` or, failing that, from the folder set on
    the SparkContext (``setCheckpointDir``), which also serves ``checkpoint()``.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder on shared storage"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def build_session(master: str | None = None, app_name: str = "tally", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions; the UI stays off. Extra ``conf``
    entries are passed through (dots written as ``__``).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()
