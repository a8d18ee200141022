"""Where jobs keep their outputs and checkpoints.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and Spark's driver can reach it, and it survives executor loss).
Only a local-mode session with no such setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "obsmart.work.dir"


class MissingWorkDirError(RuntimeError):
    """No shared folder is configured for checkpoints and job outputs."""


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up when it is missing.

    ``spark.checkpoint.dir`` is used as it is. When it is unset, a local-mode
    session gets a fresh temporary folder; a cluster session raises, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="obsmart-checkpoints-"))
    else:
        raise MissingWorkDirError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``obsmart.work.dir``, else the checkpoint folder."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get(CHECKPOINT_CONF, None)
    if shared:
        return f"{shared.rstrip('/')}/obsmart"
    return checkpoint_root(spark).rstrip("/")


def job_dir(spark: SparkSession, job: str, scope: str) -> str:
    """A stable folder for ``job`` over one input, shared by its repeated runs."""
    return f"{work_root(spark)}/{job}/{hashlib.sha256(scope.encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`work_root`."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
