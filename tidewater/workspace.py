"""Where jobs put what they write: checkpoints, reports, exports, saved models.

Everything a job writes goes under the shared folder named by ``spark.checkpoint.dir``
(read from the running session), so that a lost executor or a restarted driver finds
the same files.  Only a local-mode session without that setting gets a private folder,
which is then registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only for local mode."""
    root = spark.conf.get(_CONF_KEY, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = context_dir
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; a cluster job needs a shared folder for its outputs"
        )
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CONF_KEY, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    base = checkpoint_root(spark)
    return f"{base}/{job}/{uuid.uuid4().hex}"
