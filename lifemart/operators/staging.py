"""Materialising shared intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lifemart.session import shared_dir


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and continue from the written copy.

    Used for intermediate results that are read more than once (the month's
    current policies, coverage facts): they are computed once, later reads
    take only the columns they need, and the written copy survives lost
    executors.
    """
    path = f"{run_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder; it is removed when the driver process ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return folder.toString()
