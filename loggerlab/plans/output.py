"""Writing job results to the shared work folder and reading them back.

Reading a written table back cuts the lineage: later steps start from
files, not from a re-run of the whole plan, and an executor lost after the
write costs nothing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from loggerlab.session import run_dir


def write_parquet(df: DataFrame, path: str, partition_by=(), sort_by=()) -> None:
    w = df
    if sort_by:
        w = w.sortWithinPartitions(*partition_by, *sort_by)
    writer = w.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, job: str, partition_by=(), sort_by=(), path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table of a new run of ``job`` and return the
    table read back from the files, with the same schema (partition column
    types are not guessed from folder names)."""
    spark = df.sparkSession
    out = path or os.path.join(run_dir(spark, job), "table")
    write_parquet(df, out, partition_by, sort_by)
    return spark.read.schema(df.schema).parquet(out).select(*df.columns)
