"""Session settings the jobs rely on.

Jobs never create a session themselves; callers pass one in.  ``configure``
sets what correctness depends on (UTC, ANSI arithmetic) and leaves cluster
sizing to the deployment.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume: UTC time, ANSI mode, AQE, and generated methods that the JVM compiles."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # the JVM only interprets methods above 8,000 bytes, which makes decoding several times slower
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Where that is unset, a local
    session gets a fresh folder; on a cluster, where a machine-local folder
    would lose data, it is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = "file://" + tempfile.mkdtemp(prefix="tidepool-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Path of a new, unique sub-folder of the shared checkpoint folder; Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
