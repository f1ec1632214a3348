"""Writers for job results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_checkpoint, materialize


def as_text_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` string per row: the columns as text joined by ``sep``; null is empty."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *cols).alias("value"))


def write_text_lines(df: DataFrame, path: str, sep: str = ",", single_file: bool = True) -> None:
    """Write each row as one text line into a new folder. ``single_file`` is meant for small
    results such as a top-k report; large outputs should keep their partitions."""
    out = as_text_lines(df, sep)
    if single_file:
        out = out.coalesce(1)
    out.write.text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result as a Parquet table into a new folder, optionally with one folder in it per value of some columns."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(df: DataFrame, job: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's result as a table and return it as read from there.

    Without a ``path`` it goes to a new folder named after the job in the checkpoint folder.
    """
    path = path or fresh_checkpoint(df.sparkSession, job)
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store_report(df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write a small result as one text file, in a place as for :func:`store_table`, and return its rows."""
    rows = materialize(df, job)
    write_text_lines(rows, path or fresh_checkpoint(df.sparkSession, f"{job}-text"))
    return rows
