"""Most frequent words with ties, chi-square ties, field counts and the cost history of the trainers."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

from pyspark.sql import types as T

from tidewater.operators.chisquare import chi_square_tests
from tidewater.operators.logistic import OPTIMIZERS
from tidewater.operators.ranking import most_frequent
from tidewater.plans import text_models
from tidewater.sources.files import scan_csv_positional


def test_most_frequent_equals_a_full_sort(spark):
    rng = random.Random(3)
    counts = [("".join(rng.choices("abcdé", k=rng.randint(1, 6))), rng.choice([1, 1, 1, 2, 5, 90])) for _ in range(600)]
    counts = sorted(dict(counts).items(), key=lambda c: (-c[1], c[0]))
    table = spark.createDataFrame(counts, "word string, n long")
    for k in (1, 40, 150, len(counts), len(counts) + 5):
        assert sorted(map(tuple, most_frequent(table, k).collect()), key=lambda c: (-c[1], c[0])) == counts[:k]


def test_equal_features_have_equal_statistics(spark):
    rng = random.Random(1)
    values = [rng.choice([0.0, 0.1, 0.2, 0.7, 1.3]) for _ in range(300)]
    entries = [(row, idx, v) for idx in range(40) for row, v in enumerate(values) if v]
    rng.shuffle(entries)
    tests = chi_square_tests(
        spark.createDataFrame(entries, "line_id long, idx int, value double").repartition(13),
        spark.createDataFrame([(row, int(row % 3 == 0)) for row in range(300)], "line_id long, label int"), "line_id",
    ).collect()
    assert len(tests) == 40 and len({(r.statistic, r.p_value) for r in tests}) == 1


def test_fields_are_counted_around_quotes(spark):
    path = Path(tempfile.mkdtemp(prefix="run-csv-")) / "lines.txt"
    path.write_text('5" pipe,6" pipe\n"a,b",c\n"a ""x"", b","c,d",e\nf\n')
    schema = T.StructType([T.StructField("one", T.StringType()), T.StructField("two", T.StringType())])
    assert [r._field_count for r in scan_csv_positional(spark, str(path), schema).collect()] == [2, 2, 3, 1]


def test_cost_history_of_all_rules(spark, sf001):
    rows = text_models.text_logistic_cost_history(spark, sf001, max_steps=6).collect()
    costs = {(r.optimizer, r.step): r.cost for r in rows}
    assert len(rows) == len(costs) == 36 and {name for name, _ in costs} == set(OPTIMIZERS)
    assert len({costs[name, 0] for name in OPTIMIZERS}) == 1
    alone = text_models.train_text_logistic(text_models.text_training_data(text_models.documents(spark, sf001)), "adam", max_steps=6)
    assert all(abs(costs["adam", i] / cost - 1) < 1e-9 for i, cost in enumerate(alone.costs))
    assert costs["rmsprop", 5] < costs["rmsprop", 0]
