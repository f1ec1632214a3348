"""File scans and sinks: write small files to a fresh folder and read them back."""

from __future__ import annotations

import bz2
import tempfile
from pathlib import Path

from pyspark.sql import types as T

from tidewater.sources import files, sinks


def _scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-src-"))


def test_scan_csv_normalizes_names_and_infers(spark):
    d = _scratch()
    (d / "w.csv").write_text("fixed acidity,Person.id,label\n7.4,1,0\n6.1,2,1\n")
    df = files.scan_csv(spark, str(d / "w.csv"))
    assert df.columns == ["fixed_acidity", "Person_id", "label"]
    assert [tuple(r) for r in df.orderBy("Person_id").collect()] == [(7.4, 1, 0), (6.1, 2, 1)]


def test_scan_pipe_bzip2_with_repeated_header(spark):
    d = _scratch()
    with bz2.open(d / "k.csv.bz2", "wt") as fh:
        fh.write("Person.id|Person.id|creationDate\n1|2|x\n3|4|y\n")
    df = files.scan_csv(spark, str(d / "k.csv.bz2"), sep="|")
    assert df.columns[:2] == ["Person_id0", "Person_id1"]
    assert df.count() == 2


def test_positional_csv_counts_fields(spark):
    d = _scratch()
    (d / "t.csv").write_text("a,1.5,2\nb,2.5\nc,x,3,9\n")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType()),
                           T.StructField("n", T.IntegerType())])
    rows = {r.k: r for r in files.scan_csv_positional(spark, str(d / "t.csv"), schema).collect()}
    assert rows["a"]._field_count == 3 and rows["a"].v == 1.5
    assert rows["b"]._field_count == 2
    assert rows["c"]._field_count == 4 and rows["c"].v is None


def test_category_links_keep_quoted_commas(spark):
    d = _scratch()
    (d / "c.csv").write_text('"12","Category:Songs, 1990s"\n"13","Category:""Quoted"" works"\n')
    rows = sorted(tuple(r) for r in files.scan_category_links(spark, str(d / "c.csv")).collect())
    assert rows == [("12", "Category:Songs, 1990s"), ("13", 'Category:"Quoted" works')]


def test_text_sink_round_trip(spark):
    d = _scratch()
    df = spark.createDataFrame([("a", 3, None), ("b", 1, 2.5)], "k string, n int, x double")
    sinks.write_text_lines(df, str(d / "out"))
    parts = list((d / "out").glob("part-*"))
    assert len(parts) == 1
    assert sorted(parts[0].read_text().splitlines()) == ["a,3,", "b,1,2.5"]
    back = files.scan_text(spark, str(d / "out"))
    assert back.count() == 2


def test_partitioned_table_sink(spark):
    d = _scratch()
    df = spark.createDataFrame([("q1", "c", 1), ("q2", "d", 2)], "query string, category string, votes int")
    sinks.write_table(df, str(d / "answers"), partition_by=["query"])
    assert sorted(p.name for p in (d / "answers").iterdir() if p.is_dir()) == ["query=q1", "query=q2"]


def test_doc_corpus_files(spark):
    d = _scratch()
    # Made-up pages for the test.
    (d / "pages.txt").write_text(
        '<doc id="7" url="http://x/7" title="A">Alpha beta</doc>\n'
        "stray text\n"
        '<doc id="AU8" url="http://x/8" title="B">Gamma</doc>\n'
        '<doc id="7" url="http://x/7" title="A">Alpha beta</doc>\n'
    )
    docs = sorted((r.doc_id, r.url, r.text, r.corpus) for r in files.scan_doc_corpus(spark, str(d), "train").collect())
    assert docs == [("7", "http://x/7", "Alpha beta", "train"), ("AU8", "http://x/8", "Gamma", "train")]
