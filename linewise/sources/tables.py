"""Parquet tables: the raw line tables and the typed tables the loaders write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a parquet table.

    With ``partition_by`` and ``mode="overwrite"`` only the partitions present
    in ``df`` are replaced (dynamic partition overwrite), so re-running a load
    for the same input replaces what it wrote and leaves other partitions alone.
    """
    if partition_by:
        # Gather each partition's rows first, or every task writes a file into every partition.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
