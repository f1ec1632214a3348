"""Text vectors as sparse rows: vocabularies, term frequencies, document frequencies,
IDF, TF-IDF and cosine nearest-neighbour search.

A document vector is a set of ``(key, idx, value)`` rows holding only non-zeros, so a
document costs rows in proportion to its distinct words rather than the vocabulary
size. Vocabularies are capped by their ``size`` parameter, which is what makes
broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidewater.operators.blocks import SCORE_PARTS, nearest_in_block
from tidewater.operators.ranking import most_frequent, top_k_per_group
from tidewater.session import materialize


def token_rows(docs: DataFrame, keys: list[str], tokens: str = "tokens") -> DataFrame:
    """One ``(keys..., word)`` row per token occurrence."""
    return docs.select(*keys, F.explode(tokens).alias("word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word over all token rows; the count combines map-side, so
    very common words do not make a hot shuffle key."""
    return tokens.groupBy("word").agg(F.count("*").alias("n"))


def rank_vocabulary(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent words of ``(word, n)`` counts as ``(word, idx, n)``,
    idx 0 the most frequent.

    Ties on the count go to the alphabetically smaller word, so the cut-off is exact.
    A corpus with fewer distinct words gives a shorter vocabulary.
    """
    best = most_frequent(materialize(counts.select("word", "n"), "word-counts"), size)
    ranked = best.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))))
    return ranked.select("word", (F.col("_r") - 1).cast("int").alias("idx"), "n")


def vocabulary(tokens: DataFrame, size: int) -> DataFrame:
    """The ranked vocabulary of token rows ``(..., word)``; see :func:`rank_vocabulary`."""
    return rank_vocabulary(word_counts(tokens), size)


def doc_word_counts(docs: DataFrame, keys: list[str], tokens: str = "tokens") -> DataFrame:
    """``(keys..., word, count)``: occurrences of each word per document.

    A document without tokens keeps one row with a null word and count 0, so every
    document is represented. The grouping keys cannot be pruned away, so every job
    that reads this table shares one shuffle of it.
    """
    return (
        docs.select(*keys, F.explode_outer(tokens).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count("word").alias("count"))
    )


def lookup_words(words: DataFrame, vocab: DataFrame) -> DataFrame:
    """Attach each word's vocabulary index; words outside the vocabulary are dropped.

    The vocabulary is bounded by its size parameter, so it is broadcast and the token
    rows never shuffle to meet it.
    """
    return words.join(F.broadcast(vocab.select("word", "idx")), "word")


def doc_term_counts(tokens: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """``(key, idx, count)``: in-vocabulary occurrences of each word per document."""
    return lookup_words(tokens, vocab).groupBy(key, "idx").agg(F.count("*").alias("count"))


def term_frequency(counts: DataFrame, key: str, carry: list[str] | None = None) -> DataFrame:
    """``(key, *carry, idx, tf)`` with tf = count / the document's in-vocabulary token count.

    The per-document total is a window over one document's rows, bounded by its
    number of distinct words. ``carry`` names columns that are constant per document
    (such as its id or corpus) and are passed through.
    """
    total = F.sum("count").over(Window.partitionBy(key))
    return counts.select(key, *(carry or []), "idx", (F.col("count") / total).alias("tf"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(idx, df)``: number of documents containing each vocabulary word."""
    return counts.groupBy("idx").agg(F.count("*").alias("df"))


def inverse_document_frequency(df_table: DataFrame, n_docs: Column) -> DataFrame:
    """``(idx, idf)`` with the unsmoothed ``ln(N / df)``; ``n_docs`` may be a scalar
    subquery column."""
    return df_table.select("idx", F.log(n_docs.cast("double") / F.col("df")).alias("idf"))


def tfidf_rows(tf: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """``(key, idx, tfidf)``; the IDF table has at most one row per vocabulary word."""
    return tf.join(F.broadcast(idf.select("idx", "idf")), "idx").select(
        key, "idx", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def exact_sum(value: Column) -> Column:
    """Sum of doubles below 10^13 in steps of 10^-24, the same in whatever order rows arrive.

    Adding doubles rounds differently with each order, which would break ties between
    equal documents at random.
    """
    return F.sum(value.cast("decimal(38,24)")).cast("double")


def unit_vectors(vectors: DataFrame, key: str, value: str) -> DataFrame:
    """Scale each vector to unit L2 norm, keeping only non-zero entries.

    A vector whose entries are all zero has no direction and is dropped, so it
    matches nothing.
    """
    nz = vectors.where(F.col(value) != 0)
    squares = F.sum((F.col(value) * F.col(value)).cast("decimal(38,24)")).over(Window.partitionBy(key))
    norm = F.sqrt(squares.cast("double"))
    return nz.select(key, "idx", (F.col(value) / norm).alias("w"))


def cosine_scores(queries: DataFrame, docs: DataFrame, qkey: str, dkey: str) -> DataFrame:
    """``(qkey, dkey, score)`` cosine similarity for every query and document that share
    a word; both inputs are unit vectors ``(key, idx, w)``. Equal documents score exactly
    the same."""
    q = queries.select(F.col(qkey), "idx", F.col("w").alias("wq"))
    d = docs.select(F.col(dkey), "idx", F.col("w").alias("wd"))
    parts = (F.col("wq") * F.col("wd") * SCORE_PARTS).cast("bigint")
    return q.join(d, "idx").groupBy(qkey, dkey).agg((F.sum(parts) / SCORE_PARTS).alias("score"))


def nearest(scores: DataFrame, qkey: str, k: int, tie: list[Column]) -> DataFrame:
    """The ``k`` best-scoring documents per query with score > 0, numbered from 1."""
    positive = scores.where(F.col("score") > 0)
    return top_k_per_group(positive, [qkey], [F.desc("score"), *tie], k)


def packed_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """``(key, idx, w)`` with one row per vector: its word indexes and weights as two lists."""
    entries = vectors.groupBy(key).agg(F.collect_list(F.struct("idx", "w")).alias("v"))
    return entries.select(key, F.col("v.idx").alias("idx"), F.col("v.w").alias("w"))


def nearest_documents(queries: DataFrame, docs: DataFrame, k: int, block_docs: int = 1 << 15,
                      block_queries: int = 1 << 15) -> DataFrame:
    """``(query_id, line_id, score, rank)``: the ``k`` most similar documents of each query, itself excluded.

    Gives the rows of :func:`cosine_scores` and :func:`nearest` without storing or
    shuffling a score per pair. ``queries (query_id, idx, w)`` and ``docs (line_id, idx,
    w)`` are unit vectors with whole-number ids, as rows or packed into lists. Both are dealt into blocks of about the
    given sizes, every two blocks meet in one task, and only the ``k`` best documents of
    each query leave it. What is shuffled are the vectors, once per block of the other side.
    """

    def packed(vectors: DataFrame, key: str) -> DataFrame:
        # Fresh aliases: queries may come from the same table as the documents.
        vectors = vectors.select(F.col(key).cast("bigint").alias(key), F.col("idx").alias("idx"), F.col("w").alias("w"))
        return vectors if isinstance(vectors.schema["idx"].dataType, ArrayType) else packed_vectors(vectors, key)

    def dealt(vectors: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int").alias(own)
        return vectors.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    n_docs, n_queries = docs.select("line_id").distinct().count(), queries.select("query_id").distinct().count()
    q_blocks = max(1, -(-n_queries // block_queries))
    # Enough blocks to keep all cores busy, unless they would be tiny.
    busy = min(-(-3 * docs.sparkSession.sparkContext.defaultParallelism // q_blocks), -(-n_docs // 1024))
    d_blocks = max(1, busy, -(-n_docs // block_docs))
    q = dealt(packed(queries, "query_id"), "query_id", "q_block", q_blocks, "d_block", d_blocks)
    d = dealt(packed(docs, "line_id"), "line_id", "d_block", d_blocks, "q_block", q_blocks)
    blocks = q.groupBy("q_block", "d_block").cogroup(d.groupBy("q_block", "d_block"))
    best = blocks.applyInArrow(lambda a, b: nearest_in_block(a, b, k), "query_id bigint, line_id bigint, score double")
    return nearest(best, "query_id", k, [F.asc("line_id")])
