"""Taxi jobs against DuckDB over the same tables, plus hand-built edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from tests.conftest import assert_same_rows
from tidewater.plans import taxi

ORACLE_CASES = [
    (taxi.busiest_taxis, taxi.BUSIEST_TAXIS_SQL),
    (taxi.top_earning_drivers, taxi.TOP_EARNING_DRIVERS_SQL),
    (taxi.clean_trip_rows, taxi.CLEAN_TRIP_ROWS_SQL),
    (taxi.fit_trip_rows, taxi.FIT_TRIP_ROWS_SQL),
    (taxi.distinct_trip_rows, taxi.DISTINCT_TRIP_ROWS_SQL),
    (taxi.fare_rule_errors, taxi.FARE_RULE_ERRORS_SQL),
    (taxi.trip_fare_distance_pearson, taxi.TRIP_FARE_DISTANCE_PEARSON_SQL),
    (taxi.trip_fare_median_approx, taxi.TRIP_FARE_MEDIAN_APPROX_SQL),
    (taxi.trip_line_parse, taxi.TRIP_LINE_PARSE_SQL),
    (taxi.trip_line_rejects, taxi.TRIP_LINE_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:6], ids=[j.__name__ for j, _ in ORACLE_CASES[:6]])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_clean_rule_edges(spark):
    nan = float("nan")
    rows = [
        Row(medallion="a", trip_time_in_secs=60, trip_distance=1.0, fare_amount=5.0, total_amount=6.0),
        Row(medallion="b", trip_time_in_secs=61, trip_distance=0.10, fare_amount=5.0, total_amount=6.0),
        Row(medallion="c", trip_time_in_secs=61, trip_distance=0.11, fare_amount=nan, total_amount=6.0),
        Row(medallion="d", trip_time_in_secs=None, trip_distance=1.0, fare_amount=5.0, total_amount=6.0),
        Row(medallion="e", trip_time_in_secs=61, trip_distance=0.11, fare_amount=0.11, total_amount=0.11),
        Row(medallion="e", trip_time_in_secs=61, trip_distance=0.11, fare_amount=0.11, total_amount=0.11),
    ]
    df = spark.createDataFrame(rows, "medallion string, trip_time_in_secs bigint, trip_distance double, "
                                     "fare_amount double, total_amount double")
    got = taxi.busiest_taxis_from(df).collect()
    assert [(r.medallion, r.n_trips) for r in got] == [("e", 2)]


def test_mean_of_rates_not_ratio_of_sums(spark):
    rows = [("d", 120, 1.0, 5.0, 10.0), ("d", 600, 1.0, 5.0, 10.0)]
    df = spark.createDataFrame(rows, "hack_license string, trip_time_in_secs bigint, trip_distance double, "
                                     "fare_amount double, total_amount double")
    (r,) = taxi.top_earning_drivers_from(df).collect()
    assert math.isclose(r.mean_rate, (10 / 2 + 10 / 10) / 2)


def test_sample_is_repeatable_and_partition_free(spark, sf001):
    a = taxi.trip_bernoulli_sample(spark, sf001, 0.2, seed=3)
    b = taxi.trip_bernoulli_sample(spark, sf001, 0.2, seed=3)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.repartition(3).collect()))
    n = spark.read.parquet(f"{sf001}/taxi_trips.parquet").count()
    k = a.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def test_split_disjoint_and_whole(spark, sf001):
    s = taxi.trip_train_test_split(spark, sf001)
    n = spark.read.parquet(f"{sf001}/taxi_trips.parquet").count()
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert sum(counts.values()) == n
    assert abs(counts["train"] - 0.7 * n) <= 4 * math.sqrt(n * 0.21)


def test_line_parser_edges(spark):
    from tidewater.sources.trips import accepted_trip_lines, classify_trip_lines, rejected_trip_lines

    good = "M,H,2024-01-01 00:00:00,2024-01-01 00:10:00,600,2.00,0,0,0,0,CSH,9.50,0.50,0.50,0,n/a,10.50\r"
    lines = [
        (1, good),
        (2, "medallion,hack_license,p,d,trip_time_in_secs,trip_distance,a,b,c,d,e,fare,s,m,t,tolls,total"),
        (3, ""),
        (4, good.replace(",600,", ",60,")),
        (5, good.replace(",2.00,", ",1e400,")),
        (6, good + ",extra"),
        (7, "  " + good.replace(",600,", ", 600 ,")),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    c = classify_trip_lines(df)
    acc = {r.line_id: r for r in accepted_trip_lines(c).collect()}
    rej = {r.line_id: r.reason for r in rejected_trip_lines(c).collect()}
    assert set(acc) == {1, 7}
    assert acc[1].tolls_amount is None and acc[1].trip_time_in_secs == 600
    assert rej == {2: "not_numeric", 3: "field_count", 4: "out_of_range", 5: "not_numeric", 6: "field_count"}


def test_sample_keeps_each_taxi_share(spark, sf01):
    f = 0.01
    trips = spark.read.parquet(f"{sf01}/taxi_trips.parquet")
    n = trips.count()
    sample = taxi.trip_bernoulli_sample(spark, sf01, f, seed=11)
    k = sample.count()
    assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    full = {r.medallion: r["count"] for r in trips.groupBy("medallion").count().collect()}
    got = {r.medallion: r["count"] for r in sample.groupBy("medallion").count().collect()}
    # The extra 1 allows a taxi with only a handful of trips to be drawn once.
    for taxi_id, m in full.items():
        assert abs(got.get(taxi_id, 0) - m * f) <= 4 * math.sqrt(m * f * (1 - f)) + 1
