"""The trip table: merging a feed, loading it again, and loads that were cut short."""

from __future__ import annotations

import tempfile
from pathlib import Path

from tests.conftest import assert_same_rows
from tidewater.plans import trip_loads
from tidewater.sources.trips import TRIP_COLUMNS


def _table() -> str:
    return str(Path(tempfile.mkdtemp(prefix="run-trips-")) / "table")


def test_load_report_and_second_load(spark, sf001, duck, odd_dir, duck_odd):
    assert_same_rows(trip_loads.trip_feed_load(spark, odd_dir), duck_odd, trip_loads.TRIP_FEED_LOAD_SQL)
    table = _table()
    first = trip_loads.trip_feed_load(spark, sf001, table).collect()
    assert_same_rows(spark.createDataFrame(first), duck, trip_loads.TRIP_FEED_LOAD_SQL)
    assert sum(r.n_added for r in first) > 0
    rejected = trip_loads.stored(spark, table, "rejected").count()
    again = trip_loads.trip_feed_load(spark, sf001, table).collect()
    assert sorted((r.day, r.n_after, 0, r.n_after) for r in first) == sorted(tuple(r) for r in again)
    assert trip_loads.stored(spark, table).count() == sum(r.n_after for r in first)
    assert trip_loads.stored(spark, table, "rejected").count() == rejected > 0


# Made-up feed lines: a taxi, a driver, two times and thirteen more fields.
def _line(taxi="T1", pickup="2024-01-01 10:00:00", secs="100", fare="9.5", rest="0.5,0.5,0,n/a,10.5\r"):
    return f" {taxi} ,D,{pickup},soon,{secs},1.5,1,2,3,NaN,CSH,{fare},{rest}"


def test_lines_are_typed_rejected_and_taken_once(spark):
    lines = [
        _line(), _line(fare="99"), _line(taxi=""), _line(pickup="2024-02-30 10:00:00"), _line(pickup="2024-01-01"), _line(secs="60"),
        _line(fare="\t9"), _line(taxi="T2"), "short", _line() + ",more",
    ]
    feed = spark.createDataFrame([(9 - i, line) for i, line in enumerate(lines)], "line_id long, line string")
    table = _table()
    added = {r.medallion: r.asDict() for r in trip_loads.merge_trip_feed(feed, table).collect()}
    assert list(added["T1"]) == TRIP_COLUMNS and set(added) == {"T1", "T2"}
    assert added["T1"]["fare_amount"] == 99 and added["T1"]["trip_time_in_secs"] == 100 and added["T1"]["total_amount"] == 10.5
    assert added["T1"]["dropoff_datetime"] is added["T1"]["tolls_amount"] is added["T1"]["dropoff_latitude"] is None
    reasons = {9 - r.line_id: r.reason for r in trip_loads.stored(spark, table, "rejected").collect()}
    assert reasons == {2: "no_taxi", 3: "no_pickup_time", 4: "no_pickup_time", 5: "out_of_range", 6: "not_numeric", 8: "field_count", 9: "field_count"}
    assert trip_loads.merge_trip_feed(feed.limit(0), table).count() == 0


def test_a_load_cut_short_is_ignored_and_made_up_for(spark):
    table = _table()
    feed = spark.createDataFrame([(1, _line())], "line_id long, line string")
    trip_loads.merge_trip_feed(feed, table)
    cut = Path(table) / "trips-000001-broken"
    spark.createDataFrame([(1, _line(taxi="T9"))], "line_id long, line string").write.parquet(str(cut))
    (cut / "_SUCCESS").rename(cut / "_temporary")
    assert [r.medallion for r in trip_loads.stored(spark, table).collect()] == ["T1"]
    more = spark.createDataFrame([(1, _line()), (2, _line(taxi="T9"))], "line_id long, line string")
    assert [r.medallion for r in trip_loads.merge_trip_feed(more, table).collect()] == ["T9"]
    assert sorted(r.medallion for r in trip_loads.stored(spark, table).collect()) == ["T1", "T9"]
