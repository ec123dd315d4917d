"""Session settings and shared working folders.

Jobs that materialize intermediate tables (a landed event table, change sets,
checkpoints of streams) write them below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a table
written there survives the loss of any executor and cuts the lineage of the
plan that produced it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the settings the jobs rely on.

    UTC session time keeps message timestamps stable; adaptive execution lets
    Spark coalesce small shuffle partitions and split skewed ones at run time.
    The jobs build wide expressions (50 fields, each checked), so recording a
    Python call site for every column function is switched off: it costs a
    round trip to the JVM per call.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured.  A local session without one
    gets a fresh temporary folder, set as its checkpoint folder, because there
    the driver and all executors share one machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach"
        )
    # The setting cannot change in a running session; the context's folder can.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
