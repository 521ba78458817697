"""Where jobs keep intermediate and output tables.

Jobs that must write (model tables, run deltas, streaming checkpoints) put
their files under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is unset (a laptop or a unit
test) does a job pick a fresh local folder and set it on the context.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)
_shipped: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a fresh local one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="inboxlake-")
    _log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/inboxlake/{purpose}-{uuid.uuid4().hex[:16]}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that tasks can import it."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="inboxlake-"), "inboxlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _shipped[context.applicationId] = archive
