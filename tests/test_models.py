"""Model jobs checked by the properties their results must have."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidewater.plans import plan_prices, text_models, trip_models, wine
from tidewater.plans.taxi import clean_trips


def test_wine_models_beat_always_positive(spark, sf001):
    test = spark.read.parquet(f"{sf001}/wine_samples.parquet").where("split = 'test'").na.drop(
        subset=wine.WINE_FEATURES)
    n = test.count()
    pos = test.where("label = 1").count()
    always_one_f1 = pos / (pos + (n - pos) / 2)
    rows = {r.model: r for r in wine.wine_classifier_comparison(spark, sf001).collect()}
    assert set(rows) == {"logistic", "svm", "gbt"}
    for r in rows.values():
        assert r.tp + r.fp + r.fn + r.tn == n
        assert r.f1 > always_one_f1 - 0.02
    assert rows["gbt"].f1 >= rows["logistic"].f1 - 0.05


def test_complement_weights_sum_to_one(spark, sf001):
    assert math.isclose(sum(r.weight for r in wine.complement_class_weights(spark, sf001).collect()), 1.0)


def test_trip_regressions(spark, sf001):
    lin = trip_models.trip_total_linear_regression(spark, sf001).first()
    glm = trip_models.trip_total_glm(spark, sf001).first()
    tree = trip_models.trip_total_tree_regression(spark, sf001).first()
    n_clean = clean_trips(spark.read.parquet(f"{sf001}/taxi_trips.parquet")).where(
        F.col("tolls_amount").isNotNull()).count()
    assert lin.n_train + lin.n_test == n_clean
    for a, b in [(lin.coef_distance, glm.coef_distance), (lin.coef_tolls, glm.coef_tolls),
                 (lin.intercept, glm.intercept)]:
        assert math.isclose(a, b, rel_tol=1e-4)
    train, test = trip_models.split_clean_trips(spark, sf001, trip_models.REGRESSION_FEATURES)
    mean = train.agg(F.avg("total_amount")).first()[0]
    baseline = test.agg(F.avg((F.col("total_amount") - mean) ** 2)).first()[0]
    assert lin.mse <= 1.1 * baseline
    assert tree.mse < baseline and 1 <= tree.n_leaves <= 32


def test_high_fare_classifier_beats_majority(spark, sf001):
    r = trip_models.trip_high_fare_classifier(spark, sf001).first()
    n = r.tp + r.fp + r.fn + r.tn
    majority = max(r.tp + r.fn, r.fp + r.tn) / n
    assert r.accuracy >= majority - 0.02


def test_plan_price_models_agree(spark, sf001):
    rows = {r.model: r for r in plan_prices.plan_price_regressors(spark, sf001).collect()}
    assert all(r.n_train + r.n_test == 65 for r in rows.values())
    assert math.isclose(rows["linear"].mae, rows["glm"].mae, rel_tol=1e-4)
    assert math.isclose(rows["linear"].mse, rows["glm"].mse, rel_tol=1e-4)


def test_text_classifiers_beat_always_positive(spark, sf01):
    # A statistical property: at sf0.01 the test split holds only three case reports.
    rows = text_models.text_classifier_comparison(spark, sf01).collect()
    assert {(r.model, r.n_features) for r in rows} >= {("logistic", 200), ("svm", 200)}
    for r in rows:
        pos = r.tp + r.fn
        n = r.tp + r.fp + r.fn + r.tn
        assert r.f1 > pos / (pos + (n - pos) / 2)


def test_logistic_holdout_and_top_words(spark, sf001):
    m = text_models.text_logistic_holdout(spark, sf001).first()
    n = m.tp + m.fp + m.fn + m.tn
    assert m.accuracy >= max(m.tp + m.fn, m.fp + m.tn) / n - 0.02
    top = text_models.text_logistic_top_words(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert all(a.coefficient >= b.coefficient for a, b in zip(top, top[1:]))


def test_chi_square_selects_distinct_ranked_terms(spark, sf001):
    rows = text_models.chi_square_top_terms(spark, sf001).collect()
    assert len(rows) == min(200, len(rows)) and sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert len({r.idx for r in rows}) == len(rows)
    ordered = sorted(rows, key=lambda r: r.rank)
    assert all(a.p_value <= b.p_value for a, b in zip(ordered, ordered[1:]))


def test_ml_tokens_keep_punctuation_and_drop_stop_words(spark):
    docs = spark.createDataFrame([(1, "d1", "The cat,  sat on THE mat.")], "line_id long, doc_id string, text string")
    (row,) = text_models.ml_tokens(docs).collect()
    assert row.tokens == ["cat,", "", "sat", "mat."]


def test_top_words_lean_to_case_reports(spark, sf001):
    from tidewater.plans.text import doc_tf, documents

    top = {r.idx for r in text_models.text_logistic_top_words(spark, sf001).collect()}
    tf, _ = doc_tf(documents(spark, sf001).where("corpus = 'train'"), 10_000)
    per_class = (
        tf.withColumn("label", F.col("doc_id").contains("AU").cast("int"))
        .groupBy("label").agg(F.count_distinct("line_id").alias("n_docs"))
    )
    sizes = {r.label: r.n_docs for r in per_class.collect()}
    counts = (
        tf.where(F.col("idx").isin(list(top)))
        .withColumn("label", F.col("doc_id").contains("AU").cast("int"))
        .groupBy("idx", "label").agg(F.count("*").alias("n"))
        .collect()
    )
    share = {(r.idx, r.label): r.n / sizes[r.label] for r in counts}
    leaning = [i for i in top if share.get((i, 1), 0) > share.get((i, 0), 0)]
    assert len(leaning) >= 3
