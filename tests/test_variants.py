"""Non-default settings of the flight and social jobs, and hand-built edge cases."""

from __future__ import annotations

import tempfile
from pathlib import Path

from tests.conftest import assert_same_rows
from tidewater.plans import flights, social

TOP_POST_AUTHORS_WITH_LIKES_SQL = """
WITH r AS (SELECT reply_of_post AS post_id, count(*) AS n FROM comments WHERE reply_of_post IS NOT NULL GROUP BY 1),
l AS (SELECT post_id, count(*) AS n FROM likes GROUP BY 1)
SELECT p.post_id, p.person_id, 1 + coalesce(r.n, 0) + coalesce(l.n, 0) AS score
FROM posts p LEFT JOIN r USING (post_id) LEFT JOIN l USING (post_id)
ORDER BY score DESC, p.post_id LIMIT 10
"""

FRIEND_REACH_WITHOUT_SELF_SQL = social._TWO_HOP + """
SELECT s AS person_id, count(DISTINCT d) AS reach FROM p WHERE s <> d GROUP BY 1 ORDER BY reach DESC, person_id LIMIT 10
"""

SIMILAR_POSTS_UNMIRRORED_SQL = social.SIMILAR_POSTS_TOP_SQL.replace(
    "a.post_id <> b.post_id GROUP BY 1, 2", "a.post_id < b.post_id GROUP BY 1, 2"
).replace("JOIN n b ON a.post_id <> b.post_id", "JOIN n b ON a.post_id < b.post_id")


def test_top_post_authors_counting_likes(spark, sf001, duck):
    assert_same_rows(social.top_post_authors(spark, sf001, count_likes=True), duck, TOP_POST_AUTHORS_WITH_LIKES_SQL)


def test_friend_reach_without_self(spark, sf001, duck):
    assert_same_rows(social.friend_reach_top(spark, sf001, include_self=False), duck, FRIEND_REACH_WITHOUT_SELF_SQL)


def test_similar_posts_unmirrored(spark, sf001, duck):
    assert_same_rows(social.similar_posts_top(spark, sf001, mirrored=False), duck, SIMILAR_POSTS_UNMIRRORED_SQL)


def _folder(spark, **tables) -> str:
    d = Path(tempfile.mkdtemp(prefix="run-var-"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(d / f"{name}.parquet"))
    return str(d)


FLIGHT_SCHEMA = "airline string, day_of_week int, origin_airport string, destination_airport string, " \
                "departure_delay double, distance bigint, cancelled int"


def test_global_and_weekday_delay_winners_differ(spark):
    rows = [
        ("AA", 1, "X", "Y", 100.0, 100, 0), ("AA", 1, "X", "Y", 100.0, 100, 0),
        ("BB", 2, "X", "Y", 150.0, 100, 0), ("CC", 2, "X", "Y", 10.0, 100, 0),
        ("DD", 3, "X", "Y", None, 100, 1), ("EE", 1, "X", "Y", -5.0, 100, 0),
    ]
    d = _folder(spark, flights=(rows, FLIGHT_SCHEMA))
    top = [(r.airline, r.day_of_week, r.total_delay) for r in flights.top_delay_airline_days(spark, d, k=2).collect()]
    assert top == [("AA", 1, 200.0), ("BB", 2, 150.0)]
    per_day = {(r.day_of_week, r.rank): r.airline for r in flights.top_delays_per_weekday(spark, d, k=2).collect()}
    assert per_day == {(1, 1): "AA", (1, 2): "EE", (2, 1): "BB", (2, 2): "CC"}


def test_one_stop_routes_repeated_legs_and_no_connection(spark):
    rows = [
        ("A", 1, "LAX", "DEN", 0.0, 900, 0), ("A", 1, "LAX", "DEN", 0.0, 900, 0),
        ("A", 1, "DEN", "JFK", 0.0, 1600, 1), ("A", 1, "LAX", "SFO", 0.0, 300, 0),
        ("A", 1, "LAX", "JFK", 0.0, 2500, 0), ("A", 1, "JFK", "JFK", 0.0, 0, 0),
    ]
    d = _folder(spark, flights=(rows, FLIGHT_SCHEMA))
    got = [tuple(r) for r in flights.one_stop_routes(spark, d).collect()]
    assert got == [("LAX", "DEN", "JFK", 2)]
    legs = {tuple(r) for r in flights.flight_two_hop_legs(spark, d).collect()}
    assert ("LAX", "SFO", None) in legs and ("LAX", "DEN", "JFK") in legs


def test_reach_counts_mutual_friend_and_dead_end(spark):
    knows = [(1, 2, None), (2, 1, None), (2, 3, None), (1, 2, None), (3, 4, None)]
    d = _folder(spark, knows=(knows, "person1_id long, person2_id long, creation_date timestamp_ntz"))
    with_self = {r.person_id: r.reach for r in social.friend_reach_top(spark, d).collect()}
    without = {r.person_id: r.reach for r in social.friend_reach_top(spark, d, include_self=False).collect()}
    assert with_self == {1: 3, 2: 4, 3: 1}
    assert without == {1: 2, 2: 3, 3: 1}
    hops = {(r.person_id, r.reached_id): r.hops for r in social.knows_two_hop(spark, d).collect()}
    assert hops[(1, 1)] == 2 and hops[(1, 2)] == 1 and hops[(2, 4)] == 2 and (1, 4) not in hops


def test_reach_expands_who_can_still_win(spark):
    # Person 1 has the highest bound, but all friends know the same people; person 2 reaches more.
    knows = [(1, f, None) for f in range(10, 15)] + [(f, t, None) for f in range(10, 15) for t in range(20, 25)]
    knows += [(2, 30, None)] + [(30, t, None) for t in range(40, 55)] + [(3, 60, None), (None, 1, None)]
    d = _folder(spark, knows=(knows, "person1_id long, person2_id long, creation_date timestamp_ntz"))
    assert [tuple(r) for r in social.friend_reach_top(spark, d, k=1).collect()] == [(2, 16)]
    ranked = [tuple(r) for r in social.friend_reach_top(spark, d, k=3).collect()]
    assert ranked == [(2, 16), (30, 15), (1, 10)]


def test_post_scores_and_sets(spark):
    posts = [(10, 1, None), (11, 2, None)]
    comments = [(100, 3, 10, None, None), (101, 4, None, 100, None)]
    likes = [(5, 11, None), (5, 11, None), (6, 12, None)]
    d = _folder(
        spark,
        posts=(posts, "post_id long, person_id long, creation_date timestamp_ntz"),
        comments=(comments, "comment_id long, person_id long, reply_of_post long, reply_of_comment long, "
                            "creation_date timestamp_ntz"),
        likes=(likes, "person_id long, post_id long, creation_date timestamp_ntz"),
    )
    plain = [(r.post_id, r.score) for r in social.top_post_authors(spark, d).collect()]
    assert plain == [(10, 2), (11, 1)]
    liked = [(r.post_id, r.score) for r in social.top_post_authors(spark, d, count_likes=True).collect()]
    assert liked == [(11, 3), (10, 2)]
    sets = {r.post_id: (r.people, r.n_people) for r in social.post_people_sets(spark, d).collect()}
    assert sets == {10: ([1, 3], 2), 11: ([2, 5], 2)}
