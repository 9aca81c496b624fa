"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting unset; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that several steps can read it without recomputation.

    Unlike a cache, a checkpoint survives executor loss and truncates the lineage to the source feeds.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written_table(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet in the shared directory and read it back. Uses the session's codec by default.

    Use this instead of `materialize` for iterative joins. A checkpoint inherits its plan's size estimate,
    which every join multiplies, until planning stalls on a number with millions of digits.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
