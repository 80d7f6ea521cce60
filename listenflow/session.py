"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, adaptive execution.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "listenflow", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs; on a cluster use the cluster's own session."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on (times are read and written as UTC).

    Also makes this package importable on the executors, which run the
    pandas-based operators, like ``--py-files`` would.
    """
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path once per SparkContext.

    Nothing is shipped when the package is installed (site-packages) or was
    already passed with ``--py-files``; otherwise a zip of the source tree is
    staged on the driver and distributed by Spark like ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_listenflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    installed = any(part in ("site-packages", "dist-packages") for part in package_dir.split(os.sep))
    submitted = "listenflow" in (sc.getConf().get("spark.submit.pyFiles") or "")
    if installed or submitted:
        sc._listenflow_shipped = True
        return
    staging = tempfile.mkdtemp(prefix="listenflow-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "listenflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="listenflow")
    sc.addPyFile(archive)
    sc._listenflow_shipped = True


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set on the
    SparkContext). Only when neither is set, as in a local run, a fresh
    folder is made and registered as the checkpoint folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            path = tempfile.mkdtemp(prefix="listenflow-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder.

    Every run gets its own folder, so runs never clash and nothing needs
    deleting; jobs that resume pass the same folder again explicitly.
    """
    base = shared_dir(spark).rstrip("/")
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"

