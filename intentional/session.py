"""Where jobs write the tables and models they produce.

Jobs that must leave a written table behind (keyed sinks, saved models,
streaming checkpoints) put it below a shared folder.  On a cluster that
folder is the one the cluster names in ``spark.checkpoint.dir``; the same
folder is used for ``DataFrame.checkpoint``.  Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none, rather than guessing a local path.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables"
        )
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/intentional/{name}-{uuid.uuid4().hex[:12]}"
