"""Session settings and the shared work folder.

Library code never builds a session for a cluster: it reads the settings the
cluster gives.  ``local_session`` exists for tests and small local runs.
Lineage is cut by writing to the folder named by ``spark.checkpoint.dir``
(reliable checkpoints, never executor-local ones), so a lost executor only
costs a recomputation of the current step.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# coalesces partitions at runtime, and splits skewed shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "wordloom", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs, with a checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as it is; a fresh temporary folder is taken only for local sessions
    that have none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordloom-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; it must be set."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster)")
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    return current


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/wordloom-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and return it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of DataFrames that are no longer in use.

    Spark deletes them when its driver collects garbage.  A driver with free
    memory may put that off for half an hour, while long jobs fill the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def bucketed_table(df: DataFrame, key: str | list[str], buckets: int, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` bucketed by ``key`` under the checkpoint folder; return it and its table name.

    Two tables bucketed the same way join on the key without shuffling
    either side, and the write cuts the lineage like a checkpoint.  The table
    is external: dropping it keeps the files.
    """
    table = f"wordloom_{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).option("path", work_path(df.sparkSession, name)).saveAsTable(table)
    return df.sparkSession.table(table), table


def drop_table(spark: SparkSession, table: str) -> None:
    """Forget a table made by ``bucketed_table`` in this run."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
