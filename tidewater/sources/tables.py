"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_with_row_key(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table plus ``_row_file`` and ``_row_index``, a stable identity for each stored row.

    The pair names a row by its file and position in that file, so it does not change
    with partitioning and tells apart repeated identical rows. Samples and splits keyed
    on it are repeatable and keep each row independent.
    """
    df = read_table(spark, data_dir, name)
    return df.select(
        "*",
        df["_metadata.file_name"].alias("_row_file"),
        df["_metadata.row_index"].alias("_row_index"),
    )
