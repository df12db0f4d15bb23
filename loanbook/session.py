"""Session settings and the shared work folder.

:func:`build_session` creates a session with the settings the jobs are tuned
for (adaptive execution with skew-join splitting, no UI).  Jobs that write
tables put them under :func:`work_root`: the folder the cluster names in
``spark.checkpoint.dir`` (shared storage), so written tables survive the loss
of any executor.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("loanbook")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder, shared by driver and executors, that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder, since all its threads
    see the same disk.  On a cluster that would lose data, so it is an error.
    """
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not found:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        found = tempfile.mkdtemp(prefix="loanbook-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(found)
    return found


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs."""
    return f"{shared_folder(spark).rstrip('/')}/loanbook"


def _absolute(path: str) -> str:
    """``path`` as it is if it names a store (``s3a://...``), else from the root of the disk."""
    return path.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, so reruns replace their own output."""
    digest = hashlib.sha1("|".join(_absolute(i) for i in inputs).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{digest}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables that one run of a job writes."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
