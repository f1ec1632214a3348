"""The bounded document search gives the rows of scoring every document."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidewater.operators.text import cosine_scores, nearest, nearest_documents, packed_vectors, unit_vectors
from tidewater.plans import social, text


def test_nearest_documents_equal_full_scoring(spark):
    rng = random.Random(8)
    vectors = {}
    for doc in range(300):
        words = {min(int(rng.paretovariate(0.4)), 400) for _ in range(rng.randint(1, 40))}
        vectors[doc] = {w: rng.randint(1, 5) / (1 + 400 / w) for w in words}
    for copy in range(300, 330):
        vectors[copy] = vectors[copy % 7]
    rows = [(doc, idx, w) for doc, vector in vectors.items() for idx, w in vector.items()]
    docs = unit_vectors(spark.createDataFrame(rows, "line_id long, idx int, v double"), "line_id", "v")
    queries = docs.where("line_id % 3 = 0").withColumnRenamed("line_id", "query_id")
    full = cosine_scores(queries, docs, "query_id", "line_id").where("query_id != line_id")
    want = sorted(map(tuple, nearest(full, "query_id", 5, [F.asc("line_id")]).collect()))
    for block in (1, 60, 10**9):
        assert sorted(map(tuple, nearest_documents(queries, docs, 5, block).select("query_id", "line_id", "score", "rank").collect())) == want
    packed = nearest_documents(packed_vectors(queries, "query_id"), packed_vectors(docs, "line_id"), 5)
    assert sorted(map(tuple, packed.select("query_id", "line_id", "score", "rank").collect())) == want


def test_document_search_stores_no_table_of_pairs(spark):
    rng = random.Random(9)
    rows = [(doc, idx, 1.0 + rng.random()) for doc in range(400) for idx in {0, *(rng.randrange(1, 3000) for _ in range(30))}]
    docs = unit_vectors(spark.createDataFrame(rows, "line_id long, idx int, v double"), "line_id", "v").cache()
    queries = docs.withColumnRenamed("line_id", "query_id")
    full = cosine_scores(queries, docs, "query_id", "line_id").where("query_id != line_id")
    want = sorted(map(tuple, nearest(full, "query_id", 3, [F.asc("line_id")]).collect()))
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(root.rglob("*.parquet"))
    found = nearest_documents(queries, docs, 3, block_docs=150, block_queries=170)
    assert sorted(map(tuple, found.select("query_id", "line_id", "score", "rank").collect())) == want
    # Every two documents share word 0, so a table of scored pairs has 400 * 399 rows.
    assert sum(pq.read_metadata(f).num_rows for f in set(root.rglob("*.parquet")) - before) < 400 * 100


def test_recall_by_categories(spark, sf001, duck):
    assert_same_rows(text.knn_doc_search_recall(spark, sf001), duck, text.KNN_DOC_SEARCH_RECALL_SQL)


def test_all_similar_posts(spark, sf001, duck, odd_dir, duck_odd):
    assert_same_rows(social.similar_posts_threshold(spark, odd_dir), duck_odd, social.SIMILAR_POSTS_THRESHOLD_SQL)
    lower = social.SIMILAR_POSTS_THRESHOLD_SQL.replace("0.5", "0.1")
    rows = social.similar_posts_threshold(spark, sf001, threshold=0.1)
    assert_same_rows(rows, duck, lower)
    assert rows.count() == 2 * social.similar_posts_threshold(spark, sf001, threshold=0.1, mirrored=False).count() > 0
