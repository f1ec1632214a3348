"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import logistic
from tidewater.plans import taxi, text


def test_rankings_ignore_partitioning(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    a = taxi.busiest_taxis_from(trips).collect()
    b = taxi.busiest_taxis_from(trips.repartition(13, "hack_license")).collect()
    assert a == b


def test_trainer_ignores_partitioning(spark):
    rows = [(k, k % 2, 1.0 + (k % 2)) for k in range(30)]
    entries = [(k, j, float((k * 7 + j) % 5)) for k in range(30) for j in range(4)] + [(k, 4, 1.0) for k in range(30)]
    e = spark.createDataFrame(entries, "line_id long, idx int, value double")
    r = spark.createDataFrame(rows, "line_id long, label int, weight double")
    a = logistic.fit_logistic(e, r, 5, batch=10, max_steps=5).weights
    b = logistic.fit_logistic(e.repartition(6), r.repartition(4), 5, batch=10, max_steps=5).weights
    np.testing.assert_allclose(a, b, rtol=1e-12)


def test_term_frequency_ignores_partitioning(spark, sf001):
    docs = text.documents(spark, sf001)
    a, _ = text.doc_tf(docs, 20_000)
    b, _ = text.doc_tf(docs.repartition(11), 20_000)
    got_a = {(r.line_id, r.idx): round(r.tf, 12) for r in a.collect()}
    got_b = {(r.line_id, r.idx): round(r.tf, 12) for r in b.collect()}
    assert got_a == got_b
