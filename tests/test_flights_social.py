"""Flight, social and linear-fit jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidewater.plans import flights, social, trip_fits

CASES = [
    (flights.long_haul_airlines, flights.LONG_HAUL_AIRLINES_SQL),
    (flights.long_haul_airline_names, flights.LONG_HAUL_AIRLINE_NAMES_SQL),
    (flights.top_delay_airline_days, flights.TOP_DELAY_AIRLINE_DAYS_SQL),
    (flights.top_delays_per_weekday, flights.TOP_DELAYS_PER_WEEKDAY_SQL),
    (flights.worst_cancellation_weekday, flights.WORST_CANCELLATION_WEEKDAY_SQL),
    (flights.one_stop_routes, flights.ONE_STOP_ROUTES_SQL),
    (flights.flight_two_hop_legs, flights.FLIGHT_TWO_HOP_LEGS_SQL),
    (flights.route_flight_counts, flights.ROUTE_FLIGHT_COUNTS_SQL),
    (social.person_activity_union, social.PERSON_ACTIVITY_UNION_SQL),
    (social.most_active_people, social.MOST_ACTIVE_PEOPLE_SQL),
    (social.top_post_authors, social.TOP_POST_AUTHORS_SQL),
    (social.knows_two_hop, social.KNOWS_TWO_HOP_SQL),
    (social.friend_reach_top, social.FRIEND_REACH_TOP_SQL),
    (social.posts_likes_correlation, social.POSTS_LIKES_CORRELATION_SQL),
    (social.post_people_sets, social.POST_PEOPLE_SETS_SQL),
    (social.similar_posts_top, social.SIMILAR_POSTS_TOP_SQL),
    (trip_fits.fare_distance_ols, trip_fits.FARE_DISTANCE_OLS_SQL),
    (trip_fits.fare_distance_descent, trip_fits.FARE_DISTANCE_DESCENT_SQL),
    (trip_fits.total_fare_bold_driver, trip_fits.TOTAL_FARE_BOLD_DRIVER_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
