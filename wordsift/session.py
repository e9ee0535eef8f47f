"""Session settings and shared scratch folders.

Jobs that cut lineage or keep streaming checkpoints write below the folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a folder of its own, so that tests and laptops work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wordsift", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without ``spark.checkpoint.dir`` gets a fresh folder; a
    cluster session must name one, since a machine-local folder would not be
    visible to every executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="wordsift-"))
    return root.rstrip("/") if root else context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/wordsift/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch folder and go on from its files.

    For jobs that loop: unlike a checkpoint, files bring along nothing that the
    optimizer inferred from earlier steps, which would grow from step to step.
    """
    folder = scratch_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
