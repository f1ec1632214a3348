"""Corpus jobs against DuckDB over the same tables, plus hand-built edge cases."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.conftest import assert_same_rows
from tidewater.plans import text, text_models

CASES = [
    (text.corpus_line_parse, text.CORPUS_LINE_PARSE_SQL),
    (text.doc_labels_from_id, text.DOC_LABELS_FROM_ID_SQL),
    (text.doc_letter_tokens, text.DOC_LETTER_TOKENS_SQL),
    (text.corpus_word_counts, text.CORPUS_WORD_COUNTS_SQL),
    (text.corpus_vocabulary, text.CORPUS_VOCABULARY_SQL),
    (text.vocabulary_word_ranks, text.VOCABULARY_WORD_RANKS_SQL),
    (text.doc_term_frequency, text.DOC_TERM_FREQUENCY_SQL),
    (text.term_document_frequency, text.TERM_DOCUMENT_FREQUENCY_SQL),
    (text.term_idf, text.TERM_IDF_SQL),
    (text.doc_tfidf, text.DOC_TFIDF_SQL),
    (text.doc_token_lists, text.DOC_TOKEN_LISTS_SQL),
    (text.tf_column_sums, text.TF_COLUMN_SUMS_SQL),
    (text.balanced_class_weights, text.BALANCED_CLASS_WEIGHTS_SQL),
    (text.knn_doc_search, text.KNN_DOC_SEARCH_SQL),
    (text.knn_page_categories, text.KNN_PAGE_CATEGORIES_SQL),
    (text.page_category_stats, text.PAGE_CATEGORY_STATS_SQL),
    (text.top_categories, text.TOP_CATEGORIES_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_parse_edges(spark):
    from tidewater.sources.corpus import corpus_documents

    lines = [
        (1, "train", '<doc id="AU1" url="u1" title="t">Hello KKelvin cafés</doc>'),
        (2, "train", '<doc id="AU1" url="u1" title="t">Hello KKelvin cafés</doc>'),
        (3, "test", "no markup at all"),
        (4, "test", '<doc id="xAU2" url="u2">short'),
        (5, "test", '<doc id="9" title="x">missing url</doc>'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, corpus string, line string")
    docs = {r.line_id: r for r in text.tokenized(corpus_documents(df)).collect()}
    assert set(docs) == {1, 4}
    assert docs[1].tokens == ["hello", "k", "elvin", "caf", "s"]
    assert docs[4].doc_id == "xAU2" and docs[4].text == "" and docs[4].tokens == []


def test_tf_sums_to_one(spark, sf001):
    tf = text.doc_term_frequency(spark, sf001)
    sums = tf.groupBy("line_id").sum("tf").collect()
    assert sums and all(math.isclose(r[1], 1.0, rel_tol=1e-9) for r in sums)


def brute_force_categories(spark, folder, queries, k=10):
    """Score every document for every query in plain Python and vote."""
    import collections
    import re

    docs = text.documents(spark, folder).collect()
    toks = {d.line_id: [t.lower() for t in re.findall("[a-zA-Z]+", d.text)] for d in docs}
    counts = collections.Counter(t for ts in toks.values() for t in ts)
    vocab = {w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20000]}
    dfreq = collections.Counter(w for ts in toks.values() for w in set(ts) if w in vocab)
    n = len(docs)

    def vec(ts):
        c = collections.Counter(t for t in ts if t in vocab)
        tot = sum(c.values())
        v = {w: (x / tot) * math.log(n / dfreq[w]) for w, x in c.items()} if tot else {}
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {w: x / norm for w, x in v.items()} if norm else {}

    dv = {d.line_id: vec(toks[d.line_id]) for d in docs}
    ids = {d.line_id: d.doc_id for d in docs}
    links = collections.defaultdict(set)
    for r in spark.read.parquet(f"{folder}/page_categories.parquet").collect():
        links[r.page_id].add(r.category)
    out = {}
    for q in queries:
        qv = vec([t.lower() for t in re.findall("[a-zA-Z]+", q)])
        scores = [(sum(x * dv[i].get(w, 0.0) for w, x in qv.items()), i) for i in dv]
        best = sorted([s for s in scores if s[0] > 0], key=lambda s: (-s[0], ids[s[1]], s[1]))[:k]
        votes = collections.Counter(c for _, i in best for c in links[ids[i]])
        out[q] = sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return out


def test_categories_match_brute_force(spark, sf001):
    docs = text.documents(spark, sf001).limit(3).collect()
    queries = text.DEFAULT_CATEGORY_QUERIES + [" ".join(d.text.split()[:30]) for d in docs]
    got = text.knn_page_categories(spark, sf001, queries=queries).collect()
    want = brute_force_categories(spark, sf001, queries)
    for q in queries:
        mine = sorted((r.rank, r.category, r.votes) for r in got if r.query == q)
        assert [(c, v) for _, c, v in mine] == want[q]


def test_search_with_given_queries_finds_the_source_document(spark, sf001):
    docs = text.documents(spark, sf001).orderBy("line_id").limit(3).collect()
    queries = spark.createDataFrame([(d.line_id, d.text) for d in docs], "query_id bigint, text string")
    best = {r.query_id: r.line_id for r in text.knn_doc_search(spark, sf001, queries=queries).where("rank = 1").collect()}
    assert best == {d.line_id: d.line_id for d in docs if any(c.isalpha() for c in d.text)}


def test_ml_features_equal_a_plain_count(spark, sf001):
    docs = text.documents(spark, sf001)
    corpus = {r.line_id: r.corpus for r in docs.select("line_id", "corpus").collect()}
    counts = {r.line_id: Counter(r.tokens) for r in text_models.ml_token_lists(spark, sf001).collect()}
    train = [c for i, c in counts.items() if corpus[i] == "train"]
    total, n_docs = sum(train, Counter()), Counter(w for c in train for w in c)
    vocabulary = sorted(total, key=lambda w: (-total[w], w.encode()))[:300]
    expected = {
        (i, corpus[i], k, c[w]): c[w] * math.log((len(train) + 1) / (n_docs[w] + 1))
        for i, c in counts.items() for k, w in enumerate(vocabulary) if w in c
    }
    rows = {(r.line_id, r.corpus, r.idx, int(r["count"])): r.weight for r in text_models.ml_text_features(spark, sf001, 300).collect()}
    assert rows.keys() == expected.keys()
    assert all(math.isclose(rows[k], x, abs_tol=1e-9) for k, x in expected.items())
