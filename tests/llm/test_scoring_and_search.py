"""The language model, sharding and vector search against plain computations."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import language_model, sharding, vector_search


def test_networks_to_average_do_not_grow_with_partitions(spark, monkeypatch):
    rows = spark.createDataFrame([(i, f"a b c{i}") for i in range(90)], "doc_id long, text string")
    tasks, own = [], type(rows).mapInArrow

    def spy(table, function, *args, **kwargs):
        if function.__name__ == "learn":
            tasks.append(table.rdd.getNumPartitions())
        return own(table, function, *args, **kwargs)

    monkeypatch.setattr(type(rows), "mapInArrow", spy)
    assert language_model.score_documents(rows.repartition(60)).count() == 90
    assert len(tasks) == 1 + language_model.ROUNDS and max(tasks) <= spark.sparkContext.defaultParallelism


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(0)
    net = language_model.Network(np.array([5, 3, 9, 8, 2, 2, 1, 1.0]), 4, 3)
    net.weights = {k: v + rng.normal(0, 0.3, v.shape) for k, v in net.weights.items()}
    symbols, targets, fresh, h = rng.integers(0, 8, (6, 3)), rng.integers(0, 8, (6, 3)), rng.random((6, 3)) < 0.2, rng.normal(0, 0.1, (3, 4))
    grads, _ = net.gradients(symbols, fresh, targets, h)
    rows = grads.pop("rows")
    for name, g in grads.items():
        at = tuple(rng.integers(0, d) for d in g.shape)
        own, loss = (rows[at[0]], *at[1:]) if name == "inputs" else at, []
        for step in (1e-3, -2e-3):
            net.weights[name][own] += step
            loss.append(-net.predict(net.forward(symbols, fresh, h).reshape(-1, 4), targets.ravel())[0].sum())
        assert abs((loss[0] - loss[1]) / 2e-3 - g[at]) < 2e-3
    assert abs(sum(np.exp(net.predict(h[:1], np.array([j]))[0][0]) for j in range(8)) - 1) < 1e-6


def test_scores_of_documents(spark):
    # Two made-up languages: knowing which one a text is in helps to predict it.
    rng = np.random.default_rng(1)
    texts = {i: " ".join(f"{'ab'[i % 2]}{x}" for x in rng.zipf(1.5, 120) % 50) for i in range(400)} | {400: None, 401: "", 402: "New WORDS a1"}
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, score int")
    found = language_model.score_documents(rows).collect()
    assert len(found) == len(texts)
    words = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    total, base, score = counts.total(), 0.0, 0.0
    for r in found:
        own = words[r.doc_id]
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        if r.held_out:
            base, score = base + r.base_score, score + r.score
    assert score > 0.95 * base
    assert language_model.score_documents(rows.limit(0)).count() == 0


def test_the_network_learns_from_all_training_documents(spark, monkeypatch):
    # Made-up texts in which each word tells the next; the network's start sees only two of them.
    monkeypatch.setattr(language_model, "TRAIN_DOCUMENTS", 2)
    begins = np.random.default_rng(2).integers(0, 200, 3000)
    rows = spark.createDataFrame([(i, " ".join(f"w{(b + k) % 200}" for k in range(40))) for i, b in enumerate(begins.tolist())], "doc_id long, text string")
    held_out = language_model.score_documents(rows).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.8 * held_out[1]


def test_a_text_scores_the_same_in_any_company():
    net = language_model.Network(np.arange(1.0, 30.0))
    texts = [np.arange(n, dtype=np.int32) % 29 for n in (1, 5, 200, 33)]
    together = language_model.score_texts(net, texts)
    assert np.allclose(together, [language_model.score_texts(net, [t])[0] for t in texts], rtol=1e-4)


def test_a_long_text_takes_no_room_beside_short_ones():
    net = language_model.Network(np.arange(1.0, 30.0))
    texts = [np.arange(n, dtype=np.int32) % 29 for n in (20_000, *[5] * 600)]
    tracemalloc.start()
    try:
        scores = language_model.score_texts(net, texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(scores) == 601 and np.allclose(scores[1:], scores[1]) and peak < 40e6


def test_sharding_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(names, 10_007), sharding.slot_owners(names[:-1], 10_007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.15 * 10_007


def test_placing_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i % 50 or None, i, "x") for i in range(500)], "doc_id long, n int, shard string")
    placed = sharding.place(rows, ["doc_id"], ["a", "b", "c"])
    assert placed.count() == 500 and placed.distinct().count() == 50
    sharding.write_shards(rows, ["doc_id"], str(tmp_path / "out"), ["a", "b", "c"], 2)
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert {(r.doc_id, r.shard) for r in stored.collect()} == {(r.doc_id, r.shard) for r in placed.collect()}


def test_search_finds_the_highest_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    rows = {i: [float(x) for x in rng.integers(-20, 20, 6)] for i in range(300)} | {i: [7.0] * 6 for i in range(300, 420)}
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, values array<double>")
    found = {tuple(r) for r in vector_search.top_products(table, F.col("vec_id") % 50 == 0).collect()}
    want = set()
    for q in range(0, 420, 50):
        best = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == want
    assert vector_search.top_products(table.limit(0), F.lit(True)).count() == 0
