"""Streaming jobs reach the batch answer, also when stopped and restarted midway."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import assert_same_rows, duck_for
from tidewater.streaming import counts

CASES = [
    (counts.taxi_trip_counts_stream, counts.TAXI_TRIP_COUNTS_STREAM_SQL),
    (counts.hourly_trip_counts_stream, counts.HOURLY_TRIP_COUNTS_STREAM_SQL),
    (counts.airline_delay_totals_stream, counts.AIRLINE_DELAY_TOTALS_STREAM_SQL),
    (counts.like_counts_stream, counts.LIKE_COUNTS_STREAM_SQL),
]
IDS = [j.__name__ for j, _ in CASES]
TABLE = {
    "taxi_trip_counts_stream": "taxi_trips",
    "hourly_trip_counts_stream": "taxi_trips",
    "airline_delay_totals_stream": "flights",
    "like_counts_stream": "likes",
}


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_equals_batch(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_restart_does_not_double_count(spark, sf001, job, sql):
    table = TABLE[job.__name__]
    source = spark.read.parquet(f"{sf001}/{table}.parquet")
    feed = tempfile.mkdtemp(prefix="run-feed-")
    parts = source.randomSplit([1.0, 1.0, 1.0, 1.0], seed=5)
    run = counts.StreamRun(checkpoint=f"{feed}/_ckpt", output=f"{feed}/_out")
    for part in parts[:2]:
        part.write.mode("append").parquet(f"{feed}/{table}.parquet")
    job(spark, feed, run=run, max_files_per_trigger=1)
    for part in parts[2:]:
        part.write.mode("append").parquet(f"{feed}/{table}.parquet")
    result = job(spark, feed, run=run, max_files_per_trigger=1)
    # After the restart the answer equals the batch answer over all four files.
    assert_same_rows(result, duck_for(feed), sql)


def test_hourly_stream_with_wide_watermark_equals_batch(spark, sf001, duck):
    # The data spans one year, so a two-year delay closes no hour early.
    result = counts.hourly_trip_counts_stream(spark, sf001, watermark="730 days")
    assert_same_rows(result, duck, counts.HOURLY_TRIP_COUNTS_STREAM_SQL)
