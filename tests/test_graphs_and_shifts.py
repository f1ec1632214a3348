"""Routes, discussions, influence, suggestions and shifts against plain versions on small made-up graphs."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.conftest import assert_same_rows
from tidewater.operators.forest import find_roots
from tidewater.operators.graph import all_two_hop_pairs, two_hop_reach
from tidewater.operators.influence import page_rank
from tidewater.operators.paths import shortest_paths
from tidewater.operators.sessions import sessions
from tidewater.operators.suggestions import suggest_links
from tidewater.session import Scratch
from tidewater.plans import flights, social, taxi


@pytest.mark.parametrize("job, sql", [
    (social.discussion_threads, social.DISCUSSION_THREADS_SQL),
    (social.friend_suggestions, social.FRIEND_SUGGESTIONS_SQL),
    (taxi.driver_shifts, taxi.DRIVER_SHIFTS_SQL),
])
def test_jobs_equal_their_sql(spark, sf001, duck, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def dijkstra(legs, origin):
    onward = defaultdict(list)
    for a, b, n in legs:
        onward[a].append((b, n))
    best, heap = {}, [(0, 0, origin)]
    while heap:
        length, hops, node = heapq.heappop(heap)
        if node not in best:
            best[node] = (length, hops)
            for b, n in onward[node]:
                heapq.heappush(heap, (length + n, hops + 1, b))
    del best[origin]
    return best


def check_routes(rows, legs, origin):
    lengths = {(a, b): n for a, b, n in legs}
    assert {r[0]: (r[1], r[2]) for r in rows} == dijkstra(legs, origin)
    for node, length, hops, path in rows:
        assert path[0] == origin and path[-1] == node and len(path) == hops + 1
        assert sum(lengths[pair] for pair in zip(path, path[1:])) == length


def test_shortest_paths_of_random_graphs(spark):
    for seed in range(3):
        rng = random.Random(seed)
        legs = {(rng.randrange(40), rng.randrange(40)): rng.randint(1, 9) for _ in range(90)}
        legs = [(str(a), str(b), n) for (a, b), n in legs.items()] + [("0", "c0", 1)] + [(f"c{i}", f"c{i + 1}", 1) for i in range(12)]
        edges = spark.createDataFrame(legs, "src string, dst string, length long")
        check_routes(shortest_paths(edges, "0").collect(), legs, "0")
    assert shortest_paths(edges, "nowhere").count() == 0


def test_air_routes(spark, sf001, duck):
    legs = duck.execute("SELECT origin_airport, destination_airport, min(distance) FROM flights WHERE distance > 0 GROUP BY 1, 2").fetchall()
    check_routes(flights.shortest_air_routes(spark, sf001).collect(), legs, "LAX")


def test_roots_with_circles_and_missing_parents(spark):
    rng = random.Random(5)
    links = {i: (rng.randrange(i), None) if i % 9 else (None, i) for i in range(400)}
    links |= {i: (i - 1, None) for i in range(1001, 1101)} | {1000: (None, 7)}
    links |= {2000: (2002, None), 2001: (2000, None), 2002: (2001, None), 2003: (2000, None), 3000: (3001, None), 4000: (3000, None), 5000: (None, None)}

    def walk(node):
        depth, seen = 1, set()
        while node in links and node not in seen:
            seen.add(node)
            parent, root = links[node]
            if root is not None:
                return root, depth
            node, depth = parent, depth + 1

    table = spark.createDataFrame([(n, *link) for n, link in links.items()], "node long, parent long, root long")
    assert {r.node: (r.root, r.depth) for r in find_roots(table).collect()} == {n: walk(n) for n in links if walk(n)}


def test_a_post_counts_before_a_comment_and_must_exist(spark):
    posts = spark.createDataFrame([(1,), (2,)], "post_id long")
    when = datetime(2024, 1, 1)
    comments = spark.createDataFrame(
        [(10, 5, 1, 11, when), (11, 5, 99, None, when), (12, 6, None, 11, when), (13, 6, None, 10, when + timedelta(1))],
        "comment_id long, person_id long, reply_of_post long, reply_of_comment long, creation_date timestamp_ntz",
    )
    rows = {r[0]: tuple(r)[1:] for r in social.discussion_threads_from(posts, comments).collect()}
    assert rows == {1: (2, 2, 2, when + timedelta(1)), 2: (0, 0, 0, None)}


def test_page_rank_is_the_linear_solution(spark):
    rng = random.Random(2)
    edges = {(rng.randrange(30), rng.randrange(60)) for _ in range(150)} | {(i, 0) for i in range(60, 160)} | {(0, 1), (1, 0)}
    edges = sorted((a, b) for a, b in edges if a != b)
    nodes = sorted({n for e in edges for n in e})
    place, out = {n: i for i, n in enumerate(nodes)}, Counter(a for a, _ in edges)
    n = len(nodes)
    moves = np.full((n, n), 1 / n)
    for a in out:
        moves[:, place[a]] = 0
    for a, b in edges:
        moves[place[b], place[a]] += 1 / out[a]
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    got = {r.node: r.score for r in page_rank(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert sorted(got) == nodes and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[x] / want[place[x]] - 1) < 0.01 for x in nodes)


def test_page_rank_sends_no_table_through_the_driver(spark, monkeypatch):
    plans, keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(self, df))
    page_rank(spark.createDataFrame([(i, (i * 7) % 50 + 1) for i in range(50)], "src long, dst long")).collect()
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_influence_of_stored_people(spark, sf001, duck):
    rows = social.person_influence(spark, sf001).collect()
    people = duck.execute("SELECT count(*) FROM (SELECT person1_id FROM knows UNION SELECT person2_id FROM knows)").fetchone()[0]
    assert len(rows) == people and abs(sum(r.score for r in rows) - 1) < 1e-6 and min(r.score for r in rows) > 0


@pytest.mark.parametrize("hubs", [0, 3])
def test_two_hop_pairs_over_hubs(spark, hubs):
    rng = random.Random(hubs)
    edges = {(rng.randrange(100), rng.randrange(100)) for _ in range(250)}
    for hub in range(1000, 1000 + hubs):
        edges |= {(hub, x) for x in range(0, 300, rng.randint(1, 3))} | {(x, hub) for x in range(150) if rng.random() < 0.7}
    table = spark.createDataFrame(sorted(edges), "src long, dst long")
    want = {(a, d): 2 for a, b in edges for c, d in edges if b == c} | dict.fromkeys(edges, 1)
    for share in (5, 200):
        found = all_two_hop_pairs(table, share, chunk_rows=40)
        assert sorted(map(tuple, found.collect())) == sorted((*pair, n) for pair, n in want.items())
    # The pairs are never grouped or shuffled as a whole: the union of the parts is the last step.
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def test_reach_is_counted_without_pairs_over_hubs(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(100), rng.randrange(100)) for _ in range(250)}
    edges |= {(1000, x) for x in range(300)} | {(x, 1000) for x in range(150) if rng.random() < 0.7}
    table = spark.createDataFrame(sorted(edges), "src long, dst long")
    friends = defaultdict(set)
    for a, b in edges:
        friends[a].add(b)
    want = sorted((p, len(own.union(*(friends.get(x, ()) for x in own)))) for p, own in friends.items() if p % 2 == 0)
    found = two_hop_reach(table, table.where("src % 2 = 0").select("src").distinct())
    assert sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize("hubs", [1, 3])
def test_suggestions_through_hubs(spark, hubs):
    rng = random.Random(hubs)
    edges = {(rng.randrange(100), rng.randrange(100)) for _ in range(250)}
    for hub in range(1000, 1000 + hubs):
        edges |= {(hub, x) for x in range(0, 300, rng.randint(1, 3))} | {(x, hub) for x in range(150) if rng.random() < 0.7}
    edges = {(a, b) for a, b in edges if a != b}
    friends = defaultdict(set)
    for a, b in edges:
        friends[a].add(b)
    want = []
    for p, own in friends.items():
        shared = Counter(c for x in own for c in friends.get(x, ()) if c != p and c not in own)
        best = sorted(shared.items(), key=lambda c: (-c[1], c[0]))[:10]
        want += [(p, c, n, i) for i, (c, n) in enumerate(best, 1)]
    table = spark.createDataFrame(sorted(edges), "src long, dst long")
    got = suggest_links(table)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    in_blocks = suggest_links(table, block_ends=70, block_edges=150)
    assert sorted(tuple(r) for r in in_blocks.collect()) == sorted(want)


def test_suggestions_do_not_store_a_row_per_path(spark):
    # 60 separate groups, each around a node of its own: no node is in the middle of many of all paths.
    edges = [(100 * g, 100 * g + x) for g in range(60) for x in range(1, 60)] + [(100 * g + x, 100 * g) for g in range(60) for x in range(1, 60)]
    got = suggest_links(spark.createDataFrame(edges, "src long, dst long"), 1)
    assert got.count() == 60 * 59
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan


def test_sessions_follow_the_latest_end(spark):
    rng, gap, zero = random.Random(4), timedelta(hours=4), datetime(2024, 3, 1)
    spans = []
    for key in "ab":
        for _ in range(150):
            start = zero + timedelta(hours=rng.randrange(1200) / 2)
            spans.append((key, start, start + timedelta(hours=rng.choice([0, 1, 2, 30]) if rng.random() < 0.3 else 0.5), 1))
    want = []
    for key in "ab":
        latest = None
        for _, start, end, _ in sorted(s for s in spans if s[0] == key):
            if latest is None or start > latest + gap:
                want.append([key, start, end, 0])
                latest = end
            latest = max(latest, end)
            want[-1][2:] = latest, want[-1][3] + 1
    table = spark.createDataFrame(spans, "key string, start timestamp_ntz, end timestamp_ntz, n long")
    got = sorted((r.key, r.start, r.end, r.n) for r in sessions(table, ["key"], gap).collect())
    assert got == [tuple(w) for w in want] and len(got) > 10
