"""Page corpus jobs: parsing, letter tokens, vocabularies, TF, DF, IDF, TF-IDF,
nearest-neighbour search and category prediction, and category link statistics.

Documents come from raw ``<doc ...>`` lines; verbatim repeated lines count once and
keep their smallest ``line_id``, which is the document key throughout.
"""

from __future__ import annotations

import logging
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import letter_tokens
from tidewater.operators.ranking import top_k, top_k_per_group
from tidewater.operators.text import (
    cosine_scores,
    doc_term_counts,
    doc_word_counts,
    document_frequency,
    inverse_document_frequency,
    nearest,
    nearest_documents,
    packed_vectors,
    rank_vocabulary,
    term_frequency,
    tfidf_rows,
    token_rows,
    unit_vectors,
    vocabulary,
    word_counts,
)
from tidewater.session import materialize
from tidewater.sources.corpus import corpus_documents, malformed_line_count, parse_doc_lines
from tidewater.sources.sinks import store_table
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

SEARCH_VOCABULARY_SIZE = 20_000
CLASSIFY_VOCABULARY_SIZE = 10_000
# Marker in a document id that flags a case report.
CASE_REPORT_MARKER = "AU"
# Words looked up in the training vocabulary by default.
DEFAULT_LOOKUP_WORDS = ["applicant", "and", "attack", "protein", "car", "in"]
# Free-text questions answered with categories by default.
DEFAULT_CATEGORY_QUERIES = [
    "Sport Basketball Volleyball Soccer",
    "What is the capital city of Australia?",
    "How many goals Vancouver score last year?",
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed distinct documents ``line_id, corpus, doc_id, url, text``."""
    return corpus_documents(read_table(spark, data_dir, "corpus_lines"))


def tokenized(docs: DataFrame) -> DataFrame:
    """Documents with their letter tokens in ``tokens``."""
    return docs.withColumn("tokens", letter_tokens("text"))


def _chosen(docs: DataFrame, corpus: str | None) -> DataFrame:
    return docs if corpus is None else docs.where(F.col("corpus") == corpus)


# ------------------------------------------------------------------ parsing


def corpus_line_parse(spark: SparkSession, data_dir: str, output_path: str | None = None,
                      report: dict | None = None) -> DataFrame:
    """Parsed documents; malformed lines are dropped, counted and reported.

    The documents are written as a table. The number of dropped lines is logged and,
    when ``report`` is given, stored under ``n_malformed``.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    docs = corpus_documents(lines)
    n_bad = malformed_line_count(lines).first()["n_malformed"]
    log.info("corpus lines dropped as malformed: %d", n_bad)
    if report is not None:
        report["n_malformed"] = n_bad
    return store_table(docs, "documents", output_path)


def doc_labels_from_id(spark: SparkSession, data_dir: str, marker: str = CASE_REPORT_MARKER) -> DataFrame:
    """Case-report labels from the id, by "contains the marker" and "starts with it"."""
    docs = documents(spark, data_dir)
    return docs.select(
        "corpus",
        "doc_id",
        F.col("doc_id").contains(marker).cast("int").alias("label_contains"),
        F.col("doc_id").startswith(marker).cast("int").alias("label_starts"),
    ).distinct()


def doc_letter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lower-case letter tokens in text order."""
    return tokenized(documents(spark, data_dir)).select("line_id", "doc_id", "tokens")


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each letter token over all documents."""
    return word_counts(token_rows(tokenized(documents(spark, data_dir)), ["line_id"]))


def corpus_vocabulary_from(docs: DataFrame, size: int = SEARCH_VOCABULARY_SIZE, corpus: str | None = None) -> DataFrame:
    """Ranked vocabulary ``(word, idx, n)`` over the chosen documents' letter tokens."""
    return vocabulary(token_rows(tokenized(_chosen(docs, corpus)), ["line_id"]), size)


def corpus_vocabulary(spark: SparkSession, data_dir: str, size: int = SEARCH_VOCABULARY_SIZE,
                      corpus: str | None = None) -> DataFrame:
    """The ``size`` most frequent letter tokens, indexed from 0."""
    return corpus_vocabulary_from(documents(spark, data_dir), size, corpus)


def vocabulary_word_ranks(spark: SparkSession, data_dir: str, words: list[str] | None = None,
                          size: int = CLASSIFY_VOCABULARY_SIZE) -> DataFrame:
    """Index of each given word in the training vocabulary, null when absent."""
    words = DEFAULT_LOOKUP_WORDS if words is None else words
    vocab = corpus_vocabulary_from(documents(spark, data_dir), size, corpus="train")
    wanted = spark.createDataFrame([(w,) for w in words], "word string").select(F.lower("word").alias("word")).distinct()
    return wanted.join(F.broadcast(vocab.select("word", "idx")), "word", "left")


# ------------------------------------------------------------ vectors


def vector_parts(docs: DataFrame, size: int, vocab_corpus: str | None = None):
    """Per-document word counts, vocabulary, in-vocabulary counts and document count.

    Returns ``(words, vocab, counts, n_docs)``: ``words`` is ``(line_id, doc_id, corpus,
    word, count)`` for every parsed document, ``vocab`` is taken from ``vocab_corpus``
    documents (all when None), ``counts`` is ``(line_id, doc_id, corpus, idx, count)``
    and ``n_docs`` a scalar column with the number of parsed documents. Everything is
    derived from one word-count table, written once to the checkpoint folder, so the
    corpus is parsed and shuffled once.
    """
    words = materialize(doc_word_counts(tokenized(docs), ["line_id", "doc_id", "corpus"]))
    present = words.where(F.col("word").isNotNull())
    source = present if vocab_corpus is None else present.where(F.col("corpus") == vocab_corpus)
    vocab = rank_vocabulary(source.groupBy("word").agg(F.sum("count").alias("n")), size)
    counts = present.join(F.broadcast(vocab.select("word", "idx")), "word").select(
        "line_id", "doc_id", "corpus", "idx", "count"
    )
    n_docs = words.select(F.count_distinct("line_id")).scalar()
    return words, vocab, counts, n_docs


def _tf(counts: DataFrame) -> DataFrame:
    return term_frequency(counts, "line_id", carry=["doc_id", "corpus"])


def doc_tf(docs: DataFrame, size: int, vocab_corpus: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(line_id, doc_id, corpus, idx, tf)`` rows and the vocabulary."""
    _, vocab, counts, _ = vector_parts(docs, size, vocab_corpus)
    return _tf(counts), vocab


def doc_term_frequency(spark: SparkSession, data_dir: str, size: int = SEARCH_VOCABULARY_SIZE) -> DataFrame:
    """Term frequency of each vocabulary word per document, over in-vocabulary length."""
    tf, _ = doc_tf(documents(spark, data_dir), size)
    return tf.select("line_id", "doc_id", "idx", "tf")


def _idf_table(n_docs, counts: DataFrame, vocab: DataFrame) -> DataFrame:
    idf = inverse_document_frequency(document_frequency(counts), n_docs)
    return idf.join(F.broadcast(vocab.select("idx", "word")), "idx")


def term_document_frequency(spark: SparkSession, data_dir: str, size: int = SEARCH_VOCABULARY_SIZE) -> DataFrame:
    """Number of documents containing each vocabulary word."""
    _, vocab, counts, _ = vector_parts(documents(spark, data_dir), size)
    return document_frequency(counts).join(F.broadcast(vocab.select("idx", "word")), "idx").select("idx", "word", "df")


def term_idf(spark: SparkSession, data_dir: str, size: int = SEARCH_VOCABULARY_SIZE) -> DataFrame:
    """Unsmoothed ``ln(N / df)`` of each vocabulary word, N the parsed document count."""
    _, vocab, counts, n_docs = vector_parts(documents(spark, data_dir), size)
    return _idf_table(n_docs, counts, vocab).select("idx", "word", "idf")


def corpus_tfidf(docs: DataFrame, size: int = SEARCH_VOCABULARY_SIZE):
    """``(line_id, doc_id, corpus, idx, tfidf)``, the vocabulary and the IDF table."""
    _, vocab, counts, n_docs = vector_parts(docs, size)
    idf = _idf_table(n_docs, counts, vocab)
    tf = _tf(counts)
    weights = tf.join(F.broadcast(idf.select("idx", "idf")), "idx").select(
        "line_id", "doc_id", "corpus", "idx", (F.col("tf") * F.col("idf")).alias("tfidf")
    )
    return weights, vocab, idf


def doc_tfidf(spark: SparkSession, data_dir: str, size: int = SEARCH_VOCABULARY_SIZE) -> DataFrame:
    """TF-IDF weight of each vocabulary word in each document (zero weights kept)."""
    weights, _, _ = corpus_tfidf(documents(spark, data_dir), size)
    return weights.select("line_id", "doc_id", "idx", "tfidf")


def doc_token_lists(spark: SparkSession, data_dir: str, size: int = SEARCH_VOCABULARY_SIZE) -> DataFrame:
    """Each document's in-vocabulary word indexes, one per occurrence, sorted."""
    _, _, counts, _ = vector_parts(documents(spark, data_dir), size)
    repeated = counts.select("line_id", "doc_id", F.array_repeat("idx", F.col("count").cast("int")).alias("r"))
    return repeated.groupBy("line_id", "doc_id").agg(F.array_sort(F.flatten(F.collect_list("r"))).alias("idxs"))


def tf_column_sums(spark: SparkSession, data_dir: str, size: int = CLASSIFY_VOCABULARY_SIZE,
                   marker: str = CASE_REPORT_MARKER) -> DataFrame:
    """Element-wise sum of training documents' TF vectors per class (label by "contains")."""
    train = documents(spark, data_dir).where(F.col("corpus") == "train")
    tf, _ = doc_tf(train, size)
    return (
        tf.withColumn("label", F.col("doc_id").contains(marker).cast("int"))
        .groupBy("label", "idx")
        .agg(F.sum("tf").alias("tf_sum"))
        .where(F.col("tf_sum") != 0)
    )


def balanced_class_weights(spark: SparkSession, data_dir: str, marker: str = CASE_REPORT_MARKER) -> DataFrame:
    """Weight ``n / (2 n_c)`` for each class of the training documents."""
    train = documents(spark, data_dir).where(F.col("corpus") == "train")
    counts = train.groupBy(F.col("doc_id").contains(marker).cast("int").alias("label")).agg(
        F.count("*").alias("n_docs")
    )
    n = train.select(F.count("*")).scalar()
    return counts.select("label", "n_docs", (n / (2.0 * F.col("n_docs"))).alias("weight"))


# ------------------------------------------------------------------- search


def unit_tfidf(docs: DataFrame, size: int = SEARCH_VOCABULARY_SIZE):
    """Unit-length TF-IDF vectors of ``docs`` keyed by ``line_id``, with vocabulary and IDF.

    The vectors are written once to the checkpoint folder, since a search reads them
    for its queries, its documents and its term statistics."""
    weights, vocab, idf = corpus_tfidf(docs, size)
    unit = materialize(unit_vectors(weights.select("line_id", "idx", "tfidf"), "line_id", "tfidf"))
    return unit, weights, vocab, idf


def knn_doc_search(spark: SparkSession, data_dir: str, k: int = 10, size: int = SEARCH_VOCABULARY_SIZE,
                   queries: DataFrame | None = None) -> DataFrame:
    """The ``k`` documents most similar by TF-IDF cosine to each query.

    ``queries`` is a table of ``(query_id, text)`` vectorised with the corpus IDF; by
    default the queries are the test-corpus documents (``query_id`` their
    ``line_id``), and a document is never its own neighbour. The index is built once
    and every query is scored in the same plan; query selection and document ids come
    from the stored vectors, so the corpus text is parsed only once.
    """
    weights, vocab, idf = corpus_tfidf(documents(spark, data_dir), size)
    ids = materialize(weights.select("line_id", "doc_id", "corpus").distinct())
    unit = unit_vectors(weights.select("line_id", "idx", "tfidf"), "line_id", "tfidf")
    if queries is None:
        # A document's weights are together here, so packing them moves nothing.
        unit = materialize(packed_vectors(unit, "line_id"))
        q = unit.join(ids.where(F.col("corpus") == "test").select("line_id"), "line_id", "left_semi")
        q = q.withColumnRenamed("line_id", "query_id")
        best = nearest_documents(q, unit, k)
    else:
        scores = cosine_scores(query_vectors(queries, vocab, idf), unit, "query_id", "line_id")
        best = nearest(scores, "query_id", k, [F.asc("line_id")])
    return best.join(ids.select("line_id", "doc_id"), "line_id").select(
        "query_id", "line_id", "doc_id", "score", "rank"
    )


def knn_doc_search_recall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How well the search finds documents on the same subject, judged by their categories.

    One row per test document: its number of neighbours, how many of them carry one of
    its own categories, and their share; null without a neighbour or a category.
    """
    found = materialize(knn_doc_search(spark, data_dir, k).select("query_id", "line_id", F.col("doc_id").alias("neighbour")))
    links = read_table(spark, data_dir, "page_categories").select("page_id", "category").distinct()
    queries = documents(spark, data_dir).where(F.col("corpus") == "test").select(F.col("line_id").alias("query_id"), "doc_id")
    own = queries.join(links.withColumnRenamed("page_id", "doc_id"), "doc_id").select("query_id", "category")
    theirs = found.join(links.withColumnRenamed("page_id", "neighbour"), "neighbour")
    matching = theirs.join(own, ["query_id", "category"]).select("query_id", "line_id").distinct()
    counts = found.groupBy("query_id").agg(F.count("*").alias("n_neighbours"))
    for part in (matching.groupBy("query_id").agg(F.count("*").alias("n_matching")), own.groupBy("query_id").agg(F.count("*").alias("n_own"))):
        counts = counts.join(part, "query_id", "left")
    rows = queries.join(counts, "query_id", "left").fillna(0, ["n_neighbours", "n_matching"])
    share = F.when(F.col("n_own") > 0, F.try_divide("n_matching", "n_neighbours"))
    return rows.select("query_id", "doc_id", "n_neighbours", "n_matching", share.alias("share"))


def query_vectors(queries: DataFrame, vocab: DataFrame, idf: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors of free-text queries ``(query_id, text)`` using corpus IDF."""
    toks = token_rows(queries.withColumn("tokens", letter_tokens("text")), ["query_id"])
    tf = term_frequency(doc_term_counts(toks, vocab, "query_id"), "query_id")
    return unit_vectors(tfidf_rows(tf, idf, "query_id"), "query_id", "tfidf")


def knn_page_categories_from(docs: DataFrame, links: DataFrame, queries: DataFrame, k: int = 10,
                             size: int = SEARCH_VOCABULARY_SIZE) -> DataFrame:
    """Categories voted by each query's ``k`` nearest documents, top ``k`` per query.

    Each neighbour votes once for each distinct category linked to its id.
    """
    unit, weights, vocab, idf = unit_tfidf(docs, size)
    q = query_vectors(queries, vocab, idf)
    ids = weights.select("line_id", "doc_id").distinct()
    scores = cosine_scores(q, unit, "query_id", "line_id").join(ids, "line_id")
    best = nearest(scores, "query_id", k, [F.asc("doc_id"), F.asc("line_id")])
    cats = links.select(F.col("page_id").alias("doc_id"), "category").distinct()
    votes = best.join(cats, "doc_id").groupBy("query_id", "category").agg(F.count("*").alias("votes"))
    ranked = top_k_per_group(votes, ["query_id"], [F.desc("votes"), F.asc("category")], k)
    return ranked.join(queries.select("query_id", F.col("text").alias("query")), "query_id").select(
        "query_id", "query", "category", "votes", "rank"
    )


def knn_page_categories(spark: SparkSession, data_dir: str, queries: list[str] | None = None, k: int = 10,
                        output_path: str | None = None) -> DataFrame:
    """Predicted categories for free-text queries; each query's answer is written to its own folder."""
    texts = DEFAULT_CATEGORY_QUERIES if queries is None else queries
    qdf = spark.createDataFrame(list(enumerate(texts)), "query_id bigint, text string")
    result = knn_page_categories_from(
        documents(spark, data_dir), read_table(spark, data_dir, "page_categories"), qdf, k
    )
    return store_table(result, "category-answers", output_path, ["query_id"]).drop("query_id")


# --------------------------------------------------------------- categories


def page_category_stats(spark: SparkSession, data_dir: str, rel_error: float = 1e-4) -> DataFrame:
    """Maximum, mean, population deviation and median of category links per linked page."""
    per_page = read_table(spark, data_dir, "page_categories").groupBy("page_id").agg(F.count("*").alias("n"))
    accuracy = max(1, int(round(1.0 / rel_error)))
    return per_page.agg(
        F.count("*").alias("n_pages"),
        F.max("n").alias("max_links"),
        F.avg("n").alias("mean_links"),
        F.stddev_pop("n").alias("stddev_links"),
        F.percentile_approx("n", 0.5, accuracy).alias("median_links"),
    )


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most links; ties by ascending name."""
    counts = read_table(spark, data_dir, "page_categories").groupBy("category").agg(F.count("*").alias("n_links"))
    return top_k(counts, [F.desc("n_links"), F.asc("category")], k)


def clean_category_links(spark: SparkSession, data_dir: str, output_path: str | None = None,
                         unknown_path: str | None = None) -> DataFrame:
    """Each page's categories under one name each, with the number of raw links behind them.

    Spellings that differ in outer spaces or the case of A-Z are one category, named by its
    most frequent spelling. Links to pages that the corpus lacks are written as a table of
    their own, the others as the result.
    """
    spelling = F.btrim("category", F.lit(" "))
    same = F.translate("spelling", string.ascii_uppercase, string.ascii_lowercase)
    # Links are counted per page and spelling first, so a category with very many links is no hot key.
    links = read_table(spark, data_dir, "page_categories").select("page_id", spelling.alias("spelling")).where("spelling is not null")
    links = links.groupBy("page_id", "spelling").agg(F.count("*").alias("n_rows")).withColumn("same", same)
    spellings = links.groupBy("same", "spelling").agg(F.sum("n_rows").alias("n"))
    names = spellings.groupBy("same").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best")).select("same", F.col("best.spelling").alias("category"))
    named = links.join(names, "same").groupBy("page_id", "category").agg(F.sum("n_rows").alias("n_rows"))
    pages = parse_doc_lines(read_table(spark, data_dir, "corpus_lines").select("line")).where("is_doc").select(F.col("doc_id").alias("page_id"))
    marked = materialize(named.join(pages.distinct().withColumn("known", F.lit(True)), "page_id", "left"), "named-links")
    store_table(marked.where("known is null").drop("known"), "unknown-page-links", unknown_path)
    return store_table(marked.where("known").drop("known"), "category-links", output_path)


# ------------------------------------------------------------- expected-result SQL

CORPUS_DOCS_SQL = """
WITH d AS (SELECT line, min(line_id) AS line_id, arg_min(corpus, line_id) AS corpus FROM corpus_lines GROUP BY line),
p AS (
  SELECT line_id, corpus, line,
    CASE WHEN position('id="' IN line) > 0 THEN position('id="' IN line) + 4 ELSE 0 END AS s_id,
    CASE WHEN position('url="' IN line) > 0 THEN position('url="' IN line) + 5 ELSE 0 END AS s_url,
    CASE WHEN position('">' IN line) > 0 THEN position('">' IN line) + 2 ELSE 0 END AS s_text
  FROM d WHERE contains(line, 'id') AND contains(line, 'url=')),
q AS (
  SELECT *, CASE WHEN s_id > 0 THEN position('" url=' IN substr(line, s_id)) ELSE 0 END AS l_id,
         CASE WHEN s_url > 0 THEN position('"' IN substr(line, s_url)) ELSE 0 END AS l_url,
         substr(line, s_text) AS body
  FROM p WHERE s_id > 0 AND s_text > 0),
docs AS (
  SELECT line_id, corpus, substr(line, s_id, l_id - 1) AS doc_id,
         CASE WHEN l_url > 0 THEN substr(line, s_url, l_url - 1) END AS url,
         substr(body, 1, greatest(length(body) - 6, 0)) AS text
  FROM q WHERE l_id > 0)
"""

CORPUS_LINE_PARSE_SQL = CORPUS_DOCS_SQL + "SELECT line_id, corpus, doc_id, url, text FROM docs"

DOC_LABELS_FROM_ID_SQL = CORPUS_DOCS_SQL + """
SELECT DISTINCT corpus, doc_id, contains(doc_id, 'AU')::INT AS label_contains,
       starts_with(doc_id, 'AU')::INT AS label_starts FROM docs
"""

_TOKENS = CORPUS_DOCS_SQL + """,
toks AS (SELECT line_id, doc_id, corpus, list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda t: lower(t)) AS tokens FROM docs),
words AS (SELECT line_id, doc_id, corpus, unnest(tokens) AS word FROM toks)
"""

DOC_LETTER_TOKENS_SQL = _TOKENS + "SELECT line_id, doc_id, tokens FROM toks"

CORPUS_WORD_COUNTS_SQL = _TOKENS + "SELECT word, count(*) AS n FROM words GROUP BY word"

_VOCAB = _TOKENS + """,
vocab AS (SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INT AS idx, count(*) AS n
          FROM words GROUP BY word ORDER BY n DESC, word LIMIT 20000),
cnt AS (SELECT w.line_id, w.doc_id, v.idx, count(*) AS c FROM words w JOIN vocab v USING (word) GROUP BY ALL),
tf AS (SELECT line_id, doc_id, idx, c / sum(c) OVER (PARTITION BY line_id) AS tf FROM cnt),
dfreq AS (SELECT idx, count(*) AS df FROM cnt GROUP BY idx),
idf AS (SELECT idx, ln((SELECT count(*) FROM docs) / df) AS idf FROM dfreq)
"""

CORPUS_VOCABULARY_SQL = _VOCAB + "SELECT word, idx, n FROM vocab"

DOC_TERM_FREQUENCY_SQL = _VOCAB + "SELECT line_id, doc_id, idx, tf FROM tf"

TERM_DOCUMENT_FREQUENCY_SQL = _VOCAB + "SELECT idx, word, df FROM dfreq JOIN vocab USING (idx)"

TERM_IDF_SQL = _VOCAB + "SELECT idx, word, idf FROM idf JOIN vocab USING (idx)"

DOC_TFIDF_SQL = _VOCAB + "SELECT line_id, doc_id, idx, tf * idf AS tfidf FROM tf JOIN idf USING (idx)"

DOC_TOKEN_LISTS_SQL = _VOCAB + """
SELECT line_id, doc_id, list_sort(list(idx)) AS idxs FROM words JOIN vocab USING (word) GROUP BY line_id, doc_id
"""

KNN_DOC_SEARCH_SQL = _VOCAB + """,
w AS (SELECT line_id, idx, tf * idf AS x FROM tf JOIN idf USING (idx) WHERE tf * idf <> 0),
u AS (SELECT line_id, idx, x / sqrt(sum(x * x) OVER (PARTITION BY line_id)) AS x FROM w),
s AS (SELECT a.line_id AS query_id, b.line_id, sum(a.x * b.x) AS score FROM u a JOIN u b USING (idx)
      WHERE a.line_id IN (SELECT line_id FROM docs WHERE corpus = 'test') AND a.line_id <> b.line_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, line_id) AS rank FROM s WHERE score > 0)
SELECT query_id, r.line_id, d.doc_id, score, rank FROM r JOIN docs d USING (line_id) WHERE rank <= 10
"""

KNN_DOC_SEARCH_RECALL_SQL = f"""
WITH found AS ({KNN_DOC_SEARCH_SQL}),
docs AS ({CORPUS_LINE_PARSE_SQL}),
own AS (SELECT DISTINCT d.line_id AS query_id, c.category FROM docs d JOIN page_categories c ON c.page_id = d.doc_id),
hits AS (
  SELECT query_id, count(*) AS n_neighbours, count(*) FILTER (EXISTS (
    SELECT 1 FROM page_categories c JOIN own o ON o.category = c.category
    WHERE c.page_id = found.doc_id AND o.query_id = found.query_id)) AS n_matching
  FROM found GROUP BY 1)
SELECT d.line_id AS query_id, d.doc_id, coalesce(n_neighbours, 0) AS n_neighbours, coalesce(n_matching, 0) AS n_matching,
  CASE WHEN d.line_id IN (SELECT query_id FROM own) THEN n_matching / n_neighbours END AS share
FROM docs d LEFT JOIN hits h ON h.query_id = d.line_id WHERE d.corpus = 'test'
"""

KNN_PAGE_CATEGORIES_SQL = _VOCAB + """,
w AS (SELECT line_id, idx, tf * idf AS x FROM tf JOIN idf USING (idx) WHERE tf * idf <> 0),
u AS (SELECT line_id, idx, x / sqrt(sum(x * x) OVER (PARTITION BY line_id)) AS x FROM w),
qry AS (SELECT * FROM (VALUES (0, 'Sport Basketball Volleyball Soccer'), (1, 'What is the capital city of Australia?'),
                            (2, 'How many goals Vancouver score last year?')) t(query_id, query)),
qw AS (SELECT query_id, unnest(list_transform(regexp_extract_all(query, '[a-zA-Z]+'), lambda t: lower(t))) AS word FROM qry),
qc AS (SELECT query_id, idx, count(*) AS c FROM qw JOIN vocab USING (word) GROUP BY ALL),
qt AS (SELECT query_id, idx, (c / sum(c) OVER (PARTITION BY query_id)) * idf AS x FROM qc JOIN idf USING (idx)),
qn AS (SELECT query_id, idx, x / sqrt(sum(x * x) OVER (PARTITION BY query_id)) AS x FROM qt WHERE x <> 0),
s AS (SELECT qn.query_id, u.line_id, sum(qn.x * u.x) AS score FROM qn JOIN u USING (idx) GROUP BY 1, 2),
nb AS (SELECT s.query_id, d.doc_id, row_number() OVER (PARTITION BY s.query_id ORDER BY score DESC, d.doc_id, s.line_id) AS r
       FROM s JOIN docs d USING (line_id) WHERE score > 0),
v AS (SELECT nb.query_id, c.category, count(*) AS votes
      FROM (SELECT * FROM nb WHERE r <= 10) nb JOIN (SELECT DISTINCT page_id, category FROM page_categories) c
        ON c.page_id = nb.doc_id GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, category) AS rank FROM v)
SELECT qry.query, rk.category, rk.votes, rk.rank FROM rk JOIN qry USING (query_id) WHERE rank <= 10
"""

_TRAIN_VOCAB10K = _TOKENS + """,
tw AS (SELECT * FROM words WHERE corpus = 'train'),
vocab AS (SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INT AS idx, count(*) AS n
          FROM tw GROUP BY word ORDER BY n DESC, word LIMIT 10000)
"""

VOCABULARY_WORD_RANKS_SQL = _TRAIN_VOCAB10K + """
SELECT q.word, v.idx FROM (SELECT DISTINCT lower(w) AS word FROM
  (VALUES ('applicant'), ('and'), ('attack'), ('protein'), ('car'), ('in')) t(w)) q LEFT JOIN vocab v USING (word)
"""

TF_COLUMN_SUMS_SQL = _TRAIN_VOCAB10K + """,
cnt AS (SELECT w.line_id, w.doc_id, v.idx, count(*) AS c FROM tw w JOIN vocab v USING (word) GROUP BY ALL),
tf AS (SELECT line_id, doc_id, idx, c / sum(c) OVER (PARTITION BY line_id) AS tf FROM cnt)
SELECT contains(doc_id, 'AU')::INT AS label, idx, sum(tf) AS tf_sum FROM tf GROUP BY 1, 2 HAVING sum(tf) <> 0
"""

BALANCED_CLASS_WEIGHTS_SQL = CORPUS_DOCS_SQL + """
SELECT contains(doc_id, 'AU')::INT AS label, count(*) AS n_docs,
       (SELECT count(*) FROM docs WHERE corpus = 'train') / (2.0 * count(*)) AS weight
FROM docs WHERE corpus = 'train' GROUP BY 1
"""

PAGE_CATEGORY_STATS_SQL = """
WITH p AS (SELECT page_id, count(*) AS n FROM page_categories GROUP BY page_id)
SELECT count(*) AS n_pages, max(n) AS max_links, avg(n) AS mean_links, stddev_pop(n) AS stddev_links,
       quantile_disc(n, 0.5) AS median_links FROM p
"""

TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS n_links FROM page_categories GROUP BY category ORDER BY n_links DESC, category LIMIT 10
"""

CLEAN_CATEGORY_LINKS_SQL = CORPUS_DOCS_SQL + """,
s AS (SELECT page_id, trim(category, ' ') AS spelling, translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS same
      FROM page_categories),
n AS (SELECT same, spelling, row_number() OVER (PARTITION BY same ORDER BY count(*) DESC, spelling) AS place FROM s GROUP BY same, spelling)
SELECT page_id, n.spelling AS category, count(*) AS n_rows FROM s JOIN n ON s.same = n.same AND place = 1
WHERE page_id IN (SELECT doc_id FROM docs) GROUP BY page_id, n.spelling
"""
