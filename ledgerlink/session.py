"""Session settings and shared-storage helpers.

The reconciliation plans lean on adaptive query execution: runtime broadcast of
small join sides, coalescing of small shuffle partitions and splitting of skewed
ones (one business account may hold a large share of all rows).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the plans are tuned for; a cluster deployment passes them to
# spark-submit, tests and local runs apply them through build_session().
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}

# Upper bound on rows of a dimension that may be broadcast to every task.
DIMENSION_BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str = "local[*]", app: str = "ledgerlink",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings, UI off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


LOCAL_WORK_DIR_KEY = "ledgerlink.local.work.dir"


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staging tables.

    The cluster names it in ``spark.checkpoint.dir`` (or the application set the
    SparkContext's checkpoint folder). Only a local-mode session without either
    gets a fresh temporary folder of its own; a cluster session without one is
    refused, since a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    remembered = spark.conf.get(LOCAL_WORK_DIR_KEY, None)
    if remembered:
        return remembered
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="ledgerlink-")
    spark.conf.set(LOCAL_WORK_DIR_KEY, local)
    sc.setCheckpointDir(local)
    return local


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return os.path.join(shared_work_dir(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The result no longer depends on earlier stages, so a lost executor costs at
    most a reread, and nothing before it is computed twice.
    """
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unchanged and the planner falls back to a shuffle join.
    """
    return bounded_broadcasts([df], max_rows)[0]


def bounded_broadcasts(frames: list[DataFrame], max_rows: int = DIMENSION_BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """``bounded_broadcast`` for several frames, proving all bounds in one Spark job."""
    probes = [f.limit(max_rows + 1).select(F.lit(i).alias("_frame")) for i, f in enumerate(frames)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    counts = {r["_frame"]: r["n"] for r in union.groupBy("_frame").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(f) if counts.get(i, 0) <= max_rows else f for i, f in enumerate(frames)]
