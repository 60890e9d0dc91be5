"""Where the library writes the tables it materialises.

Intermediate tables go to the shared folder named by ``spark.checkpoint.dir`` so
that any executor can read them and a lost executor costs a re-read, not a
recomputation of the whole lineage.  A folder is only chosen here when the
session names none, as in a test on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local folder only when unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="buyagain-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one written table."""
    return f"{work_dir(spark)}/buyagain/{name}-{uuid.uuid4().hex[:12]}"
