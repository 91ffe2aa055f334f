"""Session helpers: a sensible builder and the shared work folder.

Jobs never change session settings on their own.  Jobs that must write
(quarantine tables, exports, streaming checkpoints, committed batches) write
below one shared folder: ``spark.casebook.workDir`` when set, else the
cluster's checkpoint folder (``spark.checkpoint.dir`` /
``SparkContext.setCheckpointDir``).  On a cluster that folder must be on
shared storage so that any executor and a restarted driver can see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.casebook.workDir"


def build_session(master: str | None = None, app_name: str = "casebook", **conf: str) -> SparkSession:
    """Create or get a session with the settings these jobs are tuned for.

    AQE stays on so shuffle partition counts adapt to the data and skewed
    join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        # Long document texts: smaller columnar batches keep a batch of texts in memory bounds.
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder, or None when the session names none."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _fallback_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # The warehouse folder is shared storage on a cluster, like the catalog's tables.
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/casebook-work"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder ``DataFrame.checkpoint`` writes to, set below the work folder only when unset."""
    sc = spark.sparkContext
    found = checkpoint_dir(spark)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    target = _fallback_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def work_dir(spark: SparkSession) -> str:
    """Shared folder below which jobs write their tables, reports and stream checkpoints.

    ``spark.casebook.workDir`` when set, else a folder beside the cluster's
    checkpoint folder, else one below the warehouse folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/") + "/casebook"
    return _fallback_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below the shared work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
