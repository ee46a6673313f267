"""Session helpers: where jobs keep their state and output.

Jobs never use a machine-local temporary folder. State, stream checkpoints and
written tables live below the shared folder the cluster names in
``spark.checkpoint.dir``; callers that run without one (tests, notebooks) set it
before calling a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: jobs keep state and tables in that shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/streamtally/{job}/{uuid.uuid4().hex}"
