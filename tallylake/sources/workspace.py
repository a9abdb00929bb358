"""Shared working folders for jobs that write intermediate or published data.

On a cluster every executor must see the folder, so the root is the session's
checkpoint directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
which operators configure on shared storage.  A local session without one gets
a fresh temporary folder, which only makes sense when driver and executors share
a machine; a cluster session without one is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """Raised when no shared folder is configured for a cluster session."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise WorkspaceError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs write their working data there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` while a write runs, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
