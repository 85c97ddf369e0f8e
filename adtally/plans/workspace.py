"""Shared output folders for jobs run by name.

Jobs that write tables, stats files, ledgers or checkpoints need a folder every
executor can reach. It comes from the session's ``spark.checkpoint.dir`` (the
shared folder the cluster names); a job never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a named job, below the shared folder."""
    return f"{shared_dir(spark)}/adtally/{name}/{uuid.uuid4().hex}"
