"""Named Parquet tables in a folder, one `<name>.parquet` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one named table; Catalyst prunes its columns and pushes filters into the scan.

    With `spread`, a table stored as fewer splits than the session's default
    parallelism (a small file with one row group, say) is dealt round-robin
    over that many partitions, so the per-row parsing that follows runs on
    every core. Tables already split finer than that are left as scanned, so
    large inputs pay no extra shuffle.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def read_table_schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def table_glob(tables_dir: str, name: str) -> str:
    """A glob that matches one named table's files.

    File streams watch a folder or a glob; a glob lets a stream read a
    staged single-file table as well as a landing folder of arriving files.
    """
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"
