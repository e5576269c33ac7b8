"""Reading corpus tables and cutting lineage through shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.session import new_work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared working folder and read it back.

    Later steps then read a table that every executor can reach instead of
    repeating the work, also after executors were lost.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(key: Column, parts: int) -> Column:
    """The fold of a key: CRC-32 of its text modulo ``parts`` (null stays null)."""
    return F.crc32(key.cast("string").cast("binary")) % parts
