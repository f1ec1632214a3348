"""tidewater: DataFrame-first analytics over trip feeds, page corpora, flight schedules,
social graphs and labelled samples, built on Spark SQL and MLlib.

Every job is a function of DataFrames (or of a SparkSession and a data folder) that
returns a DataFrame, so Catalyst sees the whole plan: filters and projections reach the
Parquet scan, aggregations combine map-side, and small dimension tables are broadcast
only when Spark's own size check allows it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
