"""The shared work folder: where jobs cut lineage and stage results.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor can reach.  It is read from the session; only a local-mode session
without one gets a fresh folder of its own.  Each job takes a new, uniquely
named sub-folder, so concurrent or repeated runs never touch each other's
files.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


#: The folders that materialise() wrote in this process, by the frames that read them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtflow-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work area and read it back.

    Cuts lineage (a lost executor repeats only the read) and lets several
    consumers share one computation instead of each recomputing its shuffles.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    _FOLDERS[written] = path
    return written


def discard(*frames: DataFrame) -> None:
    """Free the disk of frames that ``materialise`` returned, once all that was made from them is written."""
    for frame in frames:
        path = frame.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(frame))
        path.getFileSystem(frame.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
