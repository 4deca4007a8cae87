"""Run settings: the run clock and the shared working folder.

Jobs that store tables or streaming checkpoints need a folder every executor
can reach. It is taken from the session's ``spark.checkpoint.dir`` (the
cluster's shared checkpoint location); only a local session may do without.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a temporary folder. On a cluster each machine would write to its own disk, so
    there a missing ``spark.checkpoint.dir`` is an error.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lendflow-"))
    return context.getCheckpointDir().rstrip("/")


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_clock(value: datetime | None = None) -> datetime:
    """The run clock: the given instant, or now (UTC) when none is given."""
    if value is None:
        return datetime.now(timezone.utc)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
