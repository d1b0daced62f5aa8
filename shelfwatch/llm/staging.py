"""Intermediate tables and files in the folder that a session's executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import work_dir


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A path for one run's files, in the session's checkpoint folder."""
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps, and tasks repeated after a lost executor, then read files
    instead of computing the rows again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
