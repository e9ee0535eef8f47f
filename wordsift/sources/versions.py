"""Stored tables that are replaced as a whole.

Each write goes to a folder of its own and is then entered in a small list of
versions.  Readers take the latest version in the list, so they never see half
a table, and a write that was stopped leaves the old table in force.  One job
at a time may write a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION_SCHEMA = "version BIGINT, folder STRING"


def latest_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the version in force at ``path``; (0, None) before the first write."""
    try:
        last = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions").agg(F.max(F.struct("version", "folder")).alias("v"))
    except AnalysisException:
        return 0, None
    found = last.first()["v"]
    return (found.version, found.folder) if found else (0, None)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` as last written, or None."""
    folder = latest_version(spark, path)[1]
    return spark.read.parquet(f"{path}/{folder}") if folder else None


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it as stored.

    ``df`` may be computed from the version before.
    """
    spark = df.sparkSession
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    entry = spark.range(1).select(F.lit(latest_version(spark, path)[0] + 1).cast("long").alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(f"{path}/versions")
    return spark.read.schema(df.schema).parquet(f"{path}/{folder}")
