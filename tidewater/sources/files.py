"""Scans of delimited and line-oriented files.

Each reader returns a DataFrame; nothing is collected. Compressed inputs (``.bz2``,
``.gz``) are decoded by the codec Spark picks from the file extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.corpus import corpus_documents


def normalize_names(df: DataFrame) -> DataFrame:
    """Replace dots and spaces in column names with underscores."""
    return df.toDF(*[c.replace(".", "_").replace(" ", "_") for c in df.columns])


def scan_csv(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None) -> DataFrame:
    """A CSV file with a header line; types are inferred unless a schema is given.

    Repeated header names get Spark's position suffixes (``id0``, ``id1``), and dots or
    spaces in names become underscores.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return normalize_names(reader.csv(path))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with columns ``line_id`` (position in the input) and ``line``."""
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def scan_csv_positional(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """A headerless CSV whose fields are named by position from ``schema``.

    Lines are read as text and parsed with ``from_csv``, so a line with too few or too
    many fields is caught: ``_field_count`` holds its number of fields and the typed
    columns are null where a value does not parse.
    """
    text = spark.read.text(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col("value"), ddl, {"sep": sep, "mode": "PERMISSIVE"})
    # Fields are counted by their separators, once those in quoted fields are taken out.
    unquoted = F.regexp_replace("value", rf'(^|\Q{sep}\E)"(?:[^"\\]|\\.|"")*+"', "$1")
    count = (F.char_length(unquoted) - F.char_length(F.replace(unquoted, F.lit(sep), F.lit("")))) / len(sep) + 1
    return text.select(parsed.alias("r"), count.cast("int").alias("_field_count")).select("r.*", "_field_count")


def scan_category_links(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``(page, category)`` pairs; quoted names may contain commas."""
    schema = T.StructType([T.StructField("page_id", T.StringType()), T.StructField("category", T.StringType())])
    return spark.read.schema(schema).option("header", False).option("quote", '"').option("escape", '"').csv(path)


def scan_doc_corpus(spark: SparkSession, path: str, corpus: str | None = None) -> DataFrame:
    """Documents from text files with one ``<doc id=... url=...>text</doc>`` per line.

    Returns ``line_id, corpus, doc_id, url, text`` with malformed lines dropped and
    verbatim repeated lines kept once, as for stored corpus tables. ``corpus`` labels
    every line (for instance ``train``) when the files hold a single split.
    """
    lines = scan_text(spark, path).withColumn("corpus", F.lit(corpus).cast("string"))
    return corpus_documents(lines)
