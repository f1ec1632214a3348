"""Overlapping trips, next trips and the newer reports, against SQL and plain versions on small made-up spans."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.conftest import assert_same_rows
from tidewater.operators.following import next_events
from tidewater.operators.overlaps import mark_overlaps, overlap_depth
from tidewater.plans import flights, social, taxi_movements, text

START = datetime(2024, 3, 30)


@pytest.mark.parametrize("job, sql", [
    (taxi_movements.taxi_trip_conflicts, taxi_movements.TAXI_TRIP_CONFLICTS_SQL),
    (taxi_movements.taxi_area_earnings, taxi_movements.TAXI_AREA_EARNINGS_SQL),
    (flights.airport_disruption_days, flights.AIRPORT_DISRUPTION_DAYS_SQL),
    (social.person_retention, social.PERSON_RETENTION_SQL),
    (text.clean_category_links, text.CLEAN_CATEGORY_LINKS_SQL),
])
def test_jobs_equal_their_sql(spark, sf001, duck, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_overlaps_equal_a_minute_by_minute_count(spark):
    rng = random.Random(2)
    spans = {(k, s, s + rng.randint(1, 2000 if rng.random() < 0.1 else 90)) for k in "ab" for s in rng.sample(range(8000), 60)}
    spans |= {("c", 0, 1440), ("c", 1440, 1500)}  # one ends at midnight, just when the other begins
    moment = lambda minute: START + timedelta(minutes=minute)
    table = spark.createDataFrame([(k, moment(s), moment(e)) for k, s, e in spans] * 2, "key string, start timestamp_ntz, end timestamp_ntz")
    under_way = {k: [sum(s <= m < e for o, s, e in spans if o == k) for m in range(10_100)] for k in "abc"}
    marked = mark_overlaps(table, ["key"])
    assert {(r.key, r.start, r.end): r.overlaps for r in marked.collect()} == {
        (k, moment(s), moment(e)): max(under_way[k][s:e]) > 1 for k, s, e in spans}
    depth = {r.key: (r.max_at_once, r.overlap_secs) for r in overlap_depth(marked, ["key"]).collect()}
    assert depth == {k: (max(n), 60.0 * sum(x > 1 for x in n)) for k, n in under_way.items()}


def test_next_events_equal_a_plain_search(spark):
    rng = random.Random(3)
    moment = lambda minute: START + timedelta(minutes=minute)
    asked = [(rng.choice("ab"), rng.randrange(3000), i) for i in range(200)]
    events = [(rng.choice("ab"), rng.randrange(3000), i) for i in range(60)] + [("a", 100, 900), ("a", 100, 899), ("z", 5, 1)]
    found = next_events(
        spark.createDataFrame([(k, moment(m), i) for k, m, i in asked + asked[:5]], "key string, at timestamp_ntz, id int"),
        spark.createDataFrame([(k, moment(m), i) for k, m, i in events], "key string, at timestamp_ntz, number int"),
        ["key"], timedelta(minutes=45),
    )
    expected = {}
    for k, m, i in asked:
        later = [(t, n) for o, t, n in events if o == k and m <= t <= m + 45]
        if later:
            expected[i] = (moment(min(later)[0]), min(later)[1])
    rows = found.collect()
    assert len(rows) == len(expected) and {r.id: tuple(r.next) for r in rows} == expected
