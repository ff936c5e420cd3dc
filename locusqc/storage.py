"""Where jobs put the folders they create: output folders, stream checkpoints.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, never into a machine-local temporary folder, so that
every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Raises an error when neither is set.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that the driver and every executor can reach"
        )
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used (not created yet)."""
    return os.path.join(shared_folder(spark), "locusqc", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder under the shared one and read it from there, so that a lost executor costs no earlier step."""
    path = new_folder_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
