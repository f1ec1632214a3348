"""Jobs that write their results: text files, tables, quarantines and reports."""

from __future__ import annotations

import tempfile
from pathlib import Path

from tidewater.plans import taxi, text, trip_fits


def _out() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-out-"))


def _lines(folder: Path) -> list[str]:
    parts = sorted(folder.glob("part-*"))
    assert len(parts) == 1
    return parts[0].read_text().splitlines()


def test_busiest_taxis_written_as_one_text_file(spark, sf001):
    out = _out() / "busiest"
    rows = taxi.busiest_taxis(spark, sf001, output_path=str(out)).collect()
    lines = _lines(out)
    assert sorted(lines) == sorted(f"{r.medallion},{r.n_trips}" for r in rows) and len(lines) == 10


def test_ols_written_as_one_line(spark, sf001):
    out = _out() / "ols"
    (row,) = trip_fits.fare_distance_ols(spark, sf001, output_path=str(out)).collect()
    (line,) = _lines(out)
    slope, intercept, n = line.split(",")
    assert int(n) == row.n and abs(float(slope) - row.slope) < 1e-9


def test_trip_lines_accepted_and_quarantined(spark, sf001, duck):
    out = _out()
    accepted = taxi.trip_line_parse(spark, sf001, output_path=str(out / "trips"), quarantine_path=str(out / "bad"))
    n_ok = spark.read.parquet(str(out / "trips")).count()
    n_bad = spark.read.parquet(str(out / "bad")).count()
    assert n_ok == accepted.count()
    assert n_ok + n_bad == duck.execute("SELECT count(*) FROM trip_lines").fetchone()[0]


def test_distinct_trips_written(spark, sf001, duck):
    out = _out() / "distinct"
    taxi.distinct_trip_rows(spark, sf001, output_path=str(out))
    want = duck.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_trips)").fetchone()[0]
    assert spark.read.parquet(str(out)).count() == want


def test_corpus_parse_reports_malformed_lines(spark, sf001, duck):
    out = _out() / "docs"
    report: dict = {}
    docs = text.corpus_line_parse(spark, sf001, output_path=str(out), report=report)
    total = duck.execute("SELECT count(*) FROM corpus_lines").fetchone()[0]
    bad = duck.execute(
        "SELECT count(*) FROM corpus_lines WHERE NOT (contains(line, 'id') AND contains(line, 'url='))"
    ).fetchone()[0]
    assert report["n_malformed"] == bad and 0 < bad < total
    assert spark.read.parquet(str(out)).count() == docs.count()


def test_category_answers_written_per_query(spark, sf001):
    out = _out() / "answers"
    docs = text.documents(spark, sf001).orderBy("line_id").limit(2).collect()
    queries = [" ".join(d.text.split()[:20]) for d in docs]
    result = text.knn_page_categories(spark, sf001, queries=queries, output_path=str(out)).collect()
    answered = {r.query for r in result}
    folders = [p for p in out.iterdir() if p.is_dir()]
    assert len(answered) == 2 and len(folders) == len(answered)
    back = spark.read.parquet(str(out)).collect()
    assert sorted((r.query, r.rank) for r in back) == sorted((r.query, r.rank) for r in result)
