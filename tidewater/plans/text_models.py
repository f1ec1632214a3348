"""Text classification of case reports versus encyclopedia pages.

Two feature stacks, kept apart because they give different numbers:

* letter tokens, TF over in-vocabulary length and a 10,000-word training vocabulary,
  for the hand-written mini-batch logistic trainers;
* MLlib whitespace tokens without English stop words, raw counts over a 5,000-word
  training vocabulary and smoothed IDF ``ln((N + 1) / (df + 1))``, for chi-square
  selection and the MLlib logistic regression and linear SVM.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import IDF, CountVectorizerModel, StopWordsRemover, Tokenizer, VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.chisquare import chi_square_tests
from tidewater.operators.evaluation import CONFUSION_COLUMNS, binary_metrics
from tidewater.operators.logistic import OPTIMIZERS, LogisticFit, draw_batches, fit_all, margins, with_intercept
from tidewater.operators.models import classifier, complement_weights, with_weights
from tidewater.operators.ranking import top_k
from tidewater.operators.text import doc_word_counts, rank_vocabulary, term_frequency
from tidewater.plans.text import CASE_REPORT_MARKER, CLASSIFY_VOCABULARY_SIZE, documents, vector_parts
from tidewater.session import materialize

log = logging.getLogger(__name__)

ML_VOCABULARY_SIZE = 5_000
CHI_SQUARE_FEATURES = 200


# ------------------------------------------------------------ MLlib features


def ml_tokens(docs: DataFrame) -> DataFrame:
    """Documents with ``tokens``: lower-cased text split at every white-space character,
    English stop words removed (MLlib ``Tokenizer`` then ``StopWordsRemover``)."""
    words = Tokenizer(inputCol="text", outputCol="_words").transform(docs)
    return StopWordsRemover(inputCol="_words", outputCol="tokens").transform(words).drop("_words")


def ml_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's whitespace tokens with English stop words removed, in order."""
    return ml_tokens(documents(spark, data_dir)).select("line_id", "doc_id", "tokens")


def ml_parts(docs: DataFrame, size: int = ML_VOCABULARY_SIZE):
    """Tokenised documents, the training vocabulary ``(word, idx, n)``, per-document
    counts ``(line_id, corpus, idx, count)``, smoothed IDF ``(idx, idf)`` and the training
    documents ``(line_id, doc_id)``.

    All of them come from one per-document word-count table written once to the
    checkpoint folder."""
    tokd = ml_tokens(docs)
    words = materialize(doc_word_counts(tokd, ["line_id", "doc_id", "corpus"]))
    present = words.where(F.col("word").isNotNull())
    train_words = present.where(F.col("corpus") == "train")
    vocab = rank_vocabulary(train_words.groupBy("word").agg(F.sum("count").alias("n")), size)
    counts = present.join(F.broadcast(vocab.select("word", "idx")), "word").select("line_id", "corpus", "idx", "count")
    train = words.where(F.col("corpus") == "train").select("line_id", "doc_id").distinct()
    n_train = train.select(F.count("*")).scalar()
    dfreq = counts.where(F.col("corpus") == "train").groupBy("idx").agg(F.count("*").alias("df"))
    idf = dfreq.select("idx", F.log((n_train + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    return tokd, vocab, counts, idf, train


def ml_feature_rows(docs: DataFrame, size: int = ML_VOCABULARY_SIZE, parts=None) -> tuple[DataFrame, DataFrame]:
    """``(line_id, corpus, idx, count, weight)`` with weight = count * idf, and the vocabulary.

    ``parts`` reuses the result of :func:`ml_parts` when the caller already has it.
    """
    _, vocab, counts, idf, _ = parts if parts is not None else ml_parts(docs, size)
    rows = counts.join(F.broadcast(idf), "idx").select(
        "line_id", "corpus", "idx", "count", (F.col("count") * F.col("idf")).alias("weight")
    )
    return rows, vocab


def ml_text_features(spark: SparkSession, data_dir: str, size: int = ML_VOCABULARY_SIZE) -> DataFrame:
    """Count and smoothed TF-IDF weight of each training-vocabulary word per document."""
    rows, _ = ml_feature_rows(documents(spark, data_dir), size)
    return rows


def starts_label(doc_id: str = "doc_id", marker: str = CASE_REPORT_MARKER):
    """1 when the id starts with the case-report marker, else 0."""
    return F.col(doc_id).startswith(marker).cast("int")


def chi_square_ranking(docs: DataFrame, k: int = CHI_SQUARE_FEATURES, size: int = ML_VOCABULARY_SIZE,
                       parts=None) -> DataFrame:
    """The ``k`` TF-IDF features most dependent on the label, ``(idx, word, p_value, rank)``."""
    parts = parts if parts is not None else ml_parts(docs, size)
    rows, vocab = ml_feature_rows(docs, size, parts)
    labels = parts[-1].select("line_id", starts_label().alias("label"))
    entries = rows.where(F.col("corpus") == "train").select("line_id", "idx", F.col("weight").alias("value"))
    tests = chi_square_tests(entries.where(F.col("value") != 0), labels, "line_id")
    ranked = top_k(tests, [F.asc("p_value"), F.desc("statistic"), F.asc("idx")], k, rank_col="rank")
    return ranked.join(F.broadcast(vocab.select("idx", "word")), "idx").select("idx", "word", "p_value", "rank")


def chi_square_top_terms(spark: SparkSession, data_dir: str, k: int = CHI_SQUARE_FEATURES) -> DataFrame:
    """The 200 TF-IDF vocabulary features with the smallest chi-square p-values."""
    return chi_square_ranking(documents(spark, data_dir), k)


def text_classifier_comparison(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Weighted logistic regression and linear SVM (20 iterations each) on all 5,000
    TF-IDF features and on the 200 chosen by chi-square, scored on the test documents.

    Vocabulary, IDF, class weights and the selection are fitted on train only. Fit
    times are logged and, with ``report``, stored as ``fit_seconds_<model>_<n>``.
    """
    docs = documents(spark, data_dir)
    parts = ml_parts(docs)
    tokd, vocab, *_ = parts
    words = [r.word for r in vocab.orderBy("idx").collect()]
    cv = CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="counts")
    counted = cv.transform(tokd.withColumn("label", starts_label()))
    train = counted.where(F.col("corpus") == "train")
    test = counted.where(F.col("corpus") == "test")
    idf = IDF(inputCol="counts", outputCol="features").fit(train)
    train = with_weights(idf.transform(train), complement_weights(train, "label"), "label").cache()
    test = idf.transform(test)
    chosen = sorted(int(r.idx) for r in chi_square_ranking(docs, parts=parts).collect())
    slicer = VectorSlicer(inputCol="features", outputCol="selected", indices=chosen)
    out = None
    for n_features, tr, te, col in (
        (ML_VOCABULARY_SIZE, train, test, "features"),
        (CHI_SQUARE_FEATURES, slicer.transform(train), slicer.transform(test), "selected"),
    ):
        for kind in ("logistic", "svm"):
            started = time.perf_counter()
            model = classifier(kind, 20, features=col).fit(tr)
            seconds = time.perf_counter() - started
            log.info("text %s on %d features fitted in %.2f s", kind, n_features, seconds)
            if report is not None:
                report[f"fit_seconds_{kind}_{n_features}"] = seconds
            m = binary_metrics(model.transform(te), columns=CONFUSION_COLUMNS + ["precision", "recall", "f1"])
            m = m.select(F.lit(kind).alias("model"), F.lit(n_features).alias("n_features"), "*")
            out = m if out is None else out.unionByName(m)
    train.unpersist()
    return out


# ----------------------------------------------- mini-batch logistic on TF


@dataclass
class TextTrainingData:
    """What the text logistic model learns from, keyed by ``line_id``.

    ``train`` holds ``(line_id, label, weight)`` and ``test`` ``(line_id, label)`` of the
    documents with a vocabulary word; class c of the train set weighs ``n / (2 n_c)``.
    """

    counts: DataFrame
    vocab: DataFrame
    n_words: int
    train: DataFrame
    test: DataFrame

    def entries(self, keys: DataFrame) -> DataFrame:
        """Term frequencies ``(line_id, idx, value)`` of the chosen documents, with a constant 1 as last feature."""
        chosen = self.counts.join(keys.select("line_id").distinct(), "line_id", "left_semi")
        tf = term_frequency(chosen, "line_id").withColumnRenamed("tf", "value")
        return with_intercept(tf, chosen.select("line_id").distinct(), "line_id", self.n_words)


def text_training_data(docs: DataFrame, size: int = CLASSIFY_VOCABULARY_SIZE, marker: str = CASE_REPORT_MARKER) -> TextTrainingData:
    """Word counts, labels and class weights of the documents; the vocabulary is that of the train documents."""
    _, vocab, counts, _ = vector_parts(docs, size, vocab_corpus="train")
    vocab = materialize(vocab)
    label = F.col("doc_id").contains(marker).cast("int").alias("label")
    rows = materialize(counts.select("line_id", "corpus", label).distinct())
    train = rows.where(F.col("corpus") == "train")
    n = train.select(F.count("*")).scalar()
    weights = train.groupBy("label").agg((n / (2.0 * F.count("*"))).alias("weight"))
    train = materialize(train.join(F.broadcast(weights), "label").select("line_id", "label", "weight"))
    return TextTrainingData(counts, vocab, vocab.count(), train, rows.where(F.col("corpus") == "test").select("line_id", "label"))


def train_all(data: TextTrainingData, optimizers: tuple[str, ...], max_steps: int = 50, batch: int = 512,
              **options) -> dict[str, LogisticFit]:
    """Fit the weighted logistic model on the train documents under each update rule.

    Batches don't depend on the weights, so they are drawn first and features are built
    for the drawn documents alone. ``options`` go to :func:`fit_all`.
    """
    drawn = draw_batches(data.train, "line_id", data.train.count(), batch, max_steps)
    return fit_all(data.entries(drawn), data.train, data.n_words + 1, optimizers, max_steps=max_steps, batch=batch, **options)


def train_text_logistic(data: TextTrainingData, optimizer: str = "rmsprop", report: dict | None = None, **options) -> LogisticFit:
    """One fit of :func:`train_all`; its costs are logged and put into ``report``."""
    fit = train_all(data, (optimizer,), **options)[optimizer]
    log.info("%s logistic costs per step: %s", optimizer, fit.costs)
    if report is not None:
        report["costs"] = list(fit.costs)
    return fit


def text_logistic_cost_history(spark: SparkSession, data_dir: str, max_steps: int = 50) -> DataFrame:
    """The cost of every training step under each update rule, to compare how they converge.

    All rules start from the same weights and see the same batches. A rule's last step,
    whose cost no longer changes, has no row.
    """
    fits = train_all(text_training_data(documents(spark, data_dir)), OPTIMIZERS, max_steps)
    rows = [(name, step, cost) for name, fit in fits.items() for step, cost in zip(fit.steps, fit.costs[: len(fit.costs) - fit.settled])]
    return spark.createDataFrame(rows, "optimizer string, step int, cost double")


def coefficient_table(spark: SparkSession, fit: LogisticFit, vocab: DataFrame) -> DataFrame:
    """``(word, idx, coefficient)`` for each vocabulary word (the intercept excluded)."""
    coefs = spark.createDataFrame([(i, float(v)) for i, v in enumerate(fit.weights[:-1])],
                                  "idx int, coefficient double")
    return vocab.select("word", "idx").join(coefs, "idx").select("word", "idx", "coefficient")


def _coefficients(spark: SparkSession, data_dir: str, optimizer: str, **options) -> DataFrame:
    data = text_training_data(documents(spark, data_dir))
    return coefficient_table(spark, train_text_logistic(data, optimizer, **options), data.vocab)


def text_logistic_sgd(spark: SparkSession, data_dir: str, lr: float = 0.05, l2: float = 0.05,
                       max_steps: int = 50) -> DataFrame:
    """Word coefficients after plain mini-batch gradient descent."""
    return _coefficients(spark, data_dir, "sgd", lr=lr, l2=l2, max_steps=max_steps)


def text_logistic_momentum(spark: SparkSession, data_dir: str, lr: float = 0.05, l2: float = 0.05,
                       max_steps: int = 50) -> DataFrame:
    """Word coefficients after momentum mini-batch descent."""
    return _coefficients(spark, data_dir, "momentum", lr=lr, l2=l2, max_steps=max_steps)


def text_logistic_nesterov(spark: SparkSession, data_dir: str, lr: float = 0.05, l2: float = 0.05,
                       max_steps: int = 50) -> DataFrame:
    """Word coefficients after the lagged Nesterov-style momentum update."""
    return _coefficients(spark, data_dir, "nesterov", lr=lr, l2=l2, max_steps=max_steps)


def text_logistic_adam(spark: SparkSession, data_dir: str, lr: float = 0.05, l2: float = 0.05,
                       max_steps: int = 50, adam_v0: float = 0.0) -> DataFrame:
    """Word coefficients after bias-corrected Adam updates; ``adam_v0`` sets the
    starting second moment."""
    return _coefficients(spark, data_dir, "adam", lr=lr, l2=l2, max_steps=max_steps, adam_v0=adam_v0)


def text_logistic_adagrad(spark: SparkSession, data_dir: str, lr: float = 0.05, l2: float = 0.05,
                       max_steps: int = 50) -> DataFrame:
    """Word coefficients after Adagrad updates."""
    return _coefficients(spark, data_dir, "adagrad", lr=lr, l2=l2, max_steps=max_steps)


def text_logistic_rmsprop(spark: SparkSession, data_dir: str, lr: float = 0.05, l2: float = 0.05,
                       max_steps: int = 50) -> DataFrame:
    """Word coefficients after RMSprop updates (running mean of squared gradients)."""
    return _coefficients(spark, data_dir, "rmsprop", lr=lr, l2=l2, max_steps=max_steps)


def text_logistic_top_words(spark: SparkSession, data_dir: str, k: int = 5, report: dict | None = None) -> DataFrame:
    """The ``k`` words with the largest signed RMSprop coefficients, ranked from 1."""
    data = text_training_data(documents(spark, data_dir))
    table = coefficient_table(spark, train_text_logistic(data, report=report), data.vocab)
    return top_k(table, [F.desc("coefficient"), F.asc("idx")], k, rank_col="rank")


def text_logistic_holdout(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Test-document metrics of the RMSprop model; predicts 1 when ``w.x > 0``."""
    data = text_training_data(documents(spark, data_dir))
    fit = train_text_logistic(data, report=report)
    z = margins(data.entries(data.test), np.asarray(fit.weights), "line_id")
    scored = data.test.join(z, "line_id").select("label", (F.col("z") > 0).cast("int").alias("prediction"))
    return binary_metrics(scored)
