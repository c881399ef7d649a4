"""Where jobs keep the tables, staging folders and checkpoints they write.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private temporary root, since
a machine-local folder is useless to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_local_roots: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from the session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        root = _local_roots.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="eventide-")
            _local_roots[sc.applicationId] = root
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/eventide/{label}-{uuid.uuid4().hex[:12]}"
