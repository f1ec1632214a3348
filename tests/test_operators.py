"""Operators checked against brute-force Python versions on small hand-built rows."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest

from tidewater.operators import chisquare, logistic
from tidewater.plans import trip_fits


def test_chi2_survival_known_values():
    assert math.isclose(chisquare.chi2_survival(3.841458820694124, 1), 0.05, rel_tol=1e-6)
    assert math.isclose(chisquare.chi2_survival(5.991464547107979, 2), 0.05, rel_tol=1e-9)
    assert math.isclose(chisquare.chi2_survival(10.0, 2), math.exp(-5.0), rel_tol=1e-9)
    assert chisquare.chi2_survival(0.0, 3) == 1.0
    assert chisquare.chi2_survival(5.0, 0) == 1.0


def brute_chi2(values_by_row, labels):
    """Statistic and degrees of freedom of a value-by-label contingency table."""
    table = collections.Counter(zip(values_by_row, labels))
    vals = sorted(set(values_by_row))
    labs = sorted(set(labels))
    n = len(labels)
    stat = 0.0
    for v in vals:
        rv = sum(table[(v, y)] for y in labs)
        for y in labs:
            e = rv * labels.count(y) / n
            stat += (table[(v, y)] - e) ** 2 / e
    return stat, (len(vals) - 1) * (len(labs) - 1)


def test_chi_square_matches_brute_force(spark):
    rng = random.Random(3)
    n_rows, n_feat = 60, 5
    labels = [rng.randint(0, 1) for _ in range(n_rows)]
    dense = [[rng.choice([0.0, 0.0, 1.5, 2.5, 4.0]) if f != 4 else 0.0 for f in range(n_feat)] for _ in range(n_rows)]
    dense[0][4] = 7.0
    entries = [(r, f, v) for r in range(n_rows) for f, v in enumerate(dense[r]) if v != 0]
    e = spark.createDataFrame(entries, "row long, idx int, value double")
    lab = spark.createDataFrame(list(enumerate(labels)), "row long, label int")
    got = {r.idx: r for r in chisquare.chi_square_tests(e, lab, "row").collect()}
    for f in range(n_feat):
        stat, dof = brute_chi2([dense[r][f] for r in range(n_rows)], labels)
        assert got[f].dof == dof
        assert math.isclose(got[f].statistic, stat, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[f].p_value, chisquare.chi2_survival(stat, dof), rel_tol=1e-12)


def numpy_logistic(entries, rows, dim, batches, optimizer, steps, lr=0.05, l2=0.05):
    """The same training written directly over Python dictionaries."""
    feats = collections.defaultdict(dict)
    for k, i, v in entries:
        feats[k][i] = v
    info = {k: (y, c) for k, y, c in rows}
    w = np.random.RandomState(0).normal(0.0, 0.1, dim)
    opt = logistic._Optimizer(optimizer, dim, lr, 0.9, 0.999, 1e-7, 0.0)
    previous = 0.0
    for i in range(steps):
        chosen = sorted(batches.get(i, []))
        if not chosen:
            continue
        g = np.zeros(dim)
        loss = 0.0
        for k in chosen:
            y, c = info[k]
            z = sum(w[j] * v for j, v in feats[k].items())
            for j, v in feats[k].items():
                g[j] += c * (1 / (1 + math.exp(-z)) - y) * v
            loss += c * (math.log1p(math.exp(z)) - y * z)
        g = g / len(chosen) + 2 * l2 * w
        cost = loss / len(chosen) + l2 * float(w @ w)
        w = opt.step(w, g, i)
        if abs(cost - previous) < 1e-7:
            break
        previous = cost
    return w


@pytest.mark.parametrize("optimizer", logistic.OPTIMIZERS)
def test_trainer_matches_direct_computation(spark, optimizer):
    rng = random.Random(11)
    dim = 6
    rows, entries = [], []
    for k in range(40):
        y = rng.randint(0, 1)
        rows.append((k, y, 0.75 if y else 1.5))
        for j in rng.sample(range(dim - 1), 3):
            entries.append((k, j, rng.random() + y))
        entries.append((k, dim - 1, 1.0))
    e = spark.createDataFrame(entries, "line_id long, idx int, value double")
    r = spark.createDataFrame(rows, "line_id long, label int, weight double")
    batches = collections.defaultdict(list)
    for b in logistic.draw_batches(r, "line_id", len(rows), 10, 4).collect():
        batches[b.step].append(b.line_id)
    fit = logistic.fit_logistic(e, r, dim, optimizer=optimizer, batch=10, max_steps=4)
    want = numpy_logistic(entries, rows, dim, batches, optimizer, 4)
    np.testing.assert_allclose(fit.weights, want, rtol=1e-9, atol=1e-12)


def test_bold_driver_matches_residual_sums(spark):
    rng = random.Random(5)
    rows = [(rng.randint(120, 3600), rng.uniform(1, 30), rng.uniform(3, 100), rng.choice([0.0, 0.5, 1.0]))
            for _ in range(50)]
    rows = [(s, d, f, sc, f + sc + 3.0) for s, d, f, sc in rows]
    df = spark.createDataFrame(rows, "trip_time_in_secs long, trip_distance double, fare_amount double, "
                                     "surcharge double, total_amount double")
    got = trip_fits.total_fare_bold_driver_from(df, steps=8).orderBy("step").collect()
    x = np.array([[s / 60.0, d, f, sc, 1.0] for s, d, f, sc, _ in rows])
    y = np.array([t for *_, t in rows])
    w, rate, prev = np.zeros(5), 1e-6, None
    for i in range(8):
        r = y - x @ w
        cost = float(r @ r)
        if prev is not None:
            rate = rate * 1.05 if cost < prev else rate * 0.5
        assert math.isclose(got[i].cost, cost, rel_tol=1e-9)
        assert math.isclose(got[i].rate, rate, rel_tol=1e-12)
        w = w + rate * (x.T @ r) / len(rows)
        prev = cost


def test_no_cartesian_or_row_python_in_core_plans(spark, sf001):
    from tidewater.plans import social, text

    for df in (social.friend_reach_top(spark, sf001), text.knn_doc_search(spark, sf001),
               social.post_people_sets(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_pushdown_reaches_scan(spark, sf001):
    from tidewater.plans import flights

    plan = flights.long_haul_airlines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(distance), GreaterThanOrEqual(distance,2500)]" in plan
    assert "ReadSchema: struct<airline:string,distance:bigint>" in plan


def test_stable_uniform_ignores_partitioning(spark):
    from tidewater.functions.columns import stable_uniform

    df = spark.range(1000).withColumn("u", stable_uniform(9, "id"))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(7).collect()}
    assert a == b and all(0 <= v < 1 for v in a.values())
    assert abs(np.mean(list(a.values())) - 0.5) < 0.05


def test_equal_documents_score_exactly_the_same(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.text import cosine_scores, nearest, unit_vectors

    # Forty copies of one vector whose squares round differently in each order of adding.
    rows = [(line, i, (i * 0.1 + 0.037) ** 3 + 1e-9) for line in range(40) for i in range(30)]
    table = spark.createDataFrame(rows, "line_id long, idx int, v double").repartition(7, F.rand(3))
    unit = unit_vectors(table, "line_id", "v")
    queries = unit.where("line_id < 5").withColumnRenamed("line_id", "query_id")
    best = nearest(cosine_scores(queries, unit, "query_id", "line_id"), "query_id", 10, [F.asc("line_id")])
    assert sorted((r.query_id, r["rank"], r.line_id) for r in best.collect()) == [(q, k + 1, k) for q in range(5) for k in range(10)]


def test_positional_fields_are_counted_outside_quotes(spark, tmp_path):
    from pyspark.sql import types as T

    from tidewater.sources.files import scan_csv_positional

    schema = T.StructType([T.StructField(n, T.StringType()) for n in "abc"])
    for sep, line, n in (("|", "a|1.5|2", 3), (",", '"a, b",1.5,2', 3), (",", "a,,", 3), (",", "a", 1)):
        path = tmp_path / f"{len(line)}{ord(sep)}"
        path.write_text(line + "\n")
        assert scan_csv_positional(spark, str(path), schema, sep).first()["_field_count"] == n


def test_corpus_text_is_shuffled_once(spark, sf001):
    from tidewater.plans import text

    df = text.doc_tfidf(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The text is grouped once, while writing the word-count table; the plan that
    # uses it reads the stored table and never re-shuffles raw lines.
    assert "hashpartitioning(line#" not in plan


def test_adam_second_moment_start(spark):
    rows = [(k, k % 2, 1.0) for k in range(20)]
    entries = [(k, j, float((k + j) % 3)) for k in range(20) for j in range(3)] + [(k, 3, 1.0) for k in range(20)]
    e = spark.createDataFrame(entries, "line_id long, idx int, value double")
    r = spark.createDataFrame(rows, "line_id long, label int, weight double")
    batches = collections.defaultdict(list)
    for b in logistic.draw_batches(r, "line_id", 20, 8, 3).collect():
        batches[b.step].append(b.line_id)
    fit = logistic.fit_logistic(e, r, 4, optimizer="adam", batch=8, max_steps=3, adam_v0=4.0)
    plain = logistic.fit_logistic(e, r, 4, optimizer="adam", batch=8, max_steps=3)
    assert not np.allclose(fit.weights, plain.weights)
    np.testing.assert_allclose(plain.weights, numpy_logistic(entries, rows, 4, batches, "adam", 3), rtol=1e-9)
