"""Cutting the lineage of intermediate results in the shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that driver and executors share.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Where
    none is set, a local session gets a new temporary folder; on a cluster
    that is an error, because executors can't see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder: a lost executor costs no recomputation."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """The same rows as Parquet in the shared folder: smaller than a checkpoint, and read by column."""
    path = f"{shared_folder(frame.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
