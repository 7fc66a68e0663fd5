"""Where jobs put the tables they write.

Jobs that write (landing, silver, gold, quarantine, stream checkpoints) write
under the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor sees the same files and a lost executor loses nothing. Each call takes
a fresh sub-folder, so concurrent or repeated runs never share files.

Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``.

    Raises on a cluster without ``spark.checkpoint.dir``: machine-local
    folders are not shared between executors there.
    """
    root = spark.conf.get(_SETTING, None)
    try:
        sc = spark.sparkContext
    except NotImplementedError:  # a remote session: the server owns the folder
        if not root:
            raise RuntimeError(f"set {_SETTING} to a folder shared by all executors") from None
        return root.rstrip("/")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_SETTING} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="barlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/barlake/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage,
    so later steps survive the loss of the executors that computed it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
