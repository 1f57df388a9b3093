"""Loader parameters and session helpers shared by all jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LoaderConfig:
    """Parameters that change what the loader computes.

    window_seconds: look-back for position dedup and callsign backfill.
    poll_seconds: receiver poll interval, used as the streaming trigger.
    stage_max_age_seconds: retention of staged raw snapshots.
    failure_limit: consecutive failed loads at which the collector gives up.
    lookup_batch_size: aircraft per registry lookup round.
    """

    window_seconds: int = 600
    poll_seconds: int = 10
    stage_max_age_seconds: int = 172_800
    failure_limit: int = 3
    lookup_batch_size: int = 5


DEFAULTS = LoaderConfig()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (the cluster names a shared
    folder there). Jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for aerolake jobs")
        # A single-machine session: a scratch folder of this machine is shared by all its tasks.
        import tempfile

        root = tempfile.mkdtemp(prefix="aerolake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
