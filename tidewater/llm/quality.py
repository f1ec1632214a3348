"""Rules that tell worthless documents from useful ones.

Fixed rules reject documents that are too short or repeat themselves. On top of them a
decision list is learned from labelled documents: each rule is a readable conjunction
of thresholds on text statistics, grown condition by condition on one half of the
labelled rows and pruned on the other, and the rows that a rule covers are set aside
before the next one is sought. The list becomes one ordered ``CASE WHEN`` expression.

All statistics are built-in column functions on each document's own text, so nothing
is shuffled and no document leaves the JVM. Learning reads one table of counts per
combination of binned statistics, over at most ``MAX_LABELLED`` labelled documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import doc_texts
from tidewater.sources import read_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "!?.,;:"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

MAX_LABELLED = 20_000
MIN_PRECISION = 0.95
MIN_COVER = 5
MAX_CONDITIONS = 3
MAX_RULES = 12
CUT_SHARES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99)

#: What the learned rules may test: statistics of a text that do not depend on its length.
TESTS = ("symbol_share", "capital_share", "mark_share", "word_length", "repeat_share", "line_repeat_share", "distinct_share")


def _chars_of(text: str, chars: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("long")


def _repeated_words() -> Column:
    """Words inside ``WINDOW``-word windows that occur more than once, from ``_sorted``.

    ``_sorted`` holds a text's windows as ``(hash, place)`` in order, so equal ones are
    neighbours; the places of those are merged into stretches of words.
    """
    repeated = F.filter(
        "_sorted",
        lambda x, i: F.coalesce(x.h == F.get("_sorted", i - 1).h, F.lit(False))
        | F.coalesce(x.h == F.get("_sorted", i + 1).h, F.lit(False)),
    )
    return F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x.at)),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen.n + at + WINDOW - F.greatest(at, seen.end)).cast("long").alias("n"), (at + WINDOW).alias("end")
        ),
        lambda seen: seen.n,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` and the shares in ``TESTS``.

    Words are stretches without ASCII white space. A null text has no words, and all
    of its counts and shares are 0.
    """
    has_word = f"[^{BLANKS}]"
    split = doc_texts(docs).select(
        "doc_id", "text",
        F.filter(F.split("text", f"[{BLANKS}]+"), lambda w: w != "").alias("_words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(has_word)).alias("_lines"),
    )
    window = F.transform(
        F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    counted = split.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        _chars_of("text", SYMBOLS).alias("n_symbols"),
        _chars_of("text", CAPITALS).alias("_capitals"),
        _chars_of("text", MARKS).alias("_marks"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
        window.alias("_windows"),
    )
    some_twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    stats = counted.withColumn("_sorted", F.when(some_twice, F.sort_array(placed))).withColumn(
        "n_repeat_words", F.when(F.col("_sorted").isNotNull(), _repeated_words()).otherwise(F.lit(0).cast("long"))
    )

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_capitals", "word_chars").alias("capital_share"),
        share("_marks", "word_chars").alias("mark_share"),
        share("word_chars", "n_words").alias("word_length"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "_n_lines").alias("line_repeat_share"),
        share("_distinct", "n_words").alias("distinct_share"),
    )


@dataclass(frozen=True)
class Condition:
    """``test`` at least ``cut``, or below it."""

    test: str
    at_least: bool
    cut: float

    def column(self) -> Column:
        return F.col(self.test) >= self.cut if self.at_least else F.col(self.test) < self.cut


@dataclass(frozen=True)
class Cell:
    """Labelled documents whose statistics fall between the same cuts."""

    bins: tuple[int, ...]
    prune: bool
    bad: int
    good: int


def _covers(rule: list[tuple[int, bool, int]], cell: Cell) -> bool:
    return all((cell.bins[t] > k) == up for t, up, k in rule)


def _counts(rule: list[tuple[int, bool, int]], cells: list[Cell]) -> tuple[int, int]:
    hit = [c for c in cells if _covers(rule, c)]
    return sum(c.bad for c in hit), sum(c.good for c in hit)


def _grow(cells: list[Cell], cuts: list[list[float]]) -> list[tuple[int, bool, int]]:
    """Add the condition with the largest information gain until no good document is covered."""
    rule: list[tuple[int, bool, int]] = []
    bad, good = _counts(rule, cells)
    while bad and good and len(rule) < MAX_CONDITIONS:
        cells = [c for c in cells if _covers(rule[-1:], c)]
        best, gain = None, 1e-9
        for t, own in enumerate(cuts):
            per_bin = [[0, 0] for _ in range(len(own) + 1)]
            for c in cells:
                per_bin[c.bins[t]][0] += c.bad
                per_bin[c.bins[t]][1] += c.good
            below = [0, 0]
            for k in range(len(own)):
                below = [below[0] + per_bin[k][0], below[1] + per_bin[k][1]]
                for up, p, n in ((False, *below), (True, bad - below[0], good - below[1])):
                    if p >= MIN_COVER and (g := p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))) > gain:
                        best, gain = ((t, up, k), p, n), g
        if best is None:
            break
        rule.append(best[0])
        bad, good = best[1:]
    return rule


def _prune(rule: list[tuple[int, bool, int]], cells: list[Cell]) -> list[tuple[int, bool, int]]:
    """The beginning of the rule that separates the held-back documents best."""

    def worth(n: int) -> tuple[float, int]:
        bad, good = _counts(rule[:n], cells)
        return ((bad - good) / (bad + good) if bad + good else -1.0, -n)

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[list[Condition]]:
    """Learn rules for documents with ``quality`` 0 from ``docs`` and ``labels (doc_id, quality)``.

    At most ``max_labelled`` labelled documents take part, chosen by a hash of their
    id. Rows with a null id or quality are left out. A rule must be right for
    ``MIN_PRECISION`` of the documents it covers, on the growing and on the pruning
    half; without labels of both kinds there are no rules.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    labelled = doc_texts(docs).join(F.broadcast(chosen), "doc_id")
    # The label travels with the id, so that only labelled texts are measured.
    rows = text_statistics(labelled.select(F.struct("doc_id", "quality").alias("doc_id"), "text"))
    rows = rows.select("doc_id.*", *TESTS).persist()
    try:
        found = rows.agg(*[F.percentile_approx(t, list(CUT_SHARES), 1000).alias(t) for t in TESTS]).first()
        seen = [sorted(set(found[t] or [])) for t in TESTS]
        # Half-way between the values found, so that a cut is not itself a common value.
        cuts = [[(a + b) / 2 for a, b in zip(own, own[1:])] for own in seen]
        bins = [sum(((F.col(t) >= c).cast("int") for c in own), F.lit(0)).alias(t) for t, own in zip(TESTS, cuts)]
        prune = (F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 1).alias("prune")
        counts = rows.select("quality", prune, *bins).groupBy("prune", *TESTS).agg(
            F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") != 0).alias("good")
        ).collect()
    finally:
        rows.unpersist()
    cells = sorted(
        (Cell(tuple(r[t] for t in TESTS), r.prune, r.bad, r.good) for r in counts), key=lambda c: (c.bins, c.prune)
    )
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        grow, held = [c for c in cells if not c.prune], [c for c in cells if c.prune]
        rule = _prune(_grow(grow, cuts), held)
        if not rule:
            break
        (bad, good), (held_bad, held_good) = _counts(rule, grow), _counts(rule, held)
        if bad < MIN_COVER or bad < MIN_PRECISION * (bad + good) or held_bad < MIN_PRECISION * max(1, held_bad + held_good):
            break
        rules.append([Condition(TESTS[t], up, cuts[t][k]) for t, up, k in rule])
        cells = [c for c in cells if not _covers(rule, c)]
    return rules


def decision_list(rules: list[list[Condition]]) -> Column:
    """The place (from 1) of the first rule that holds, null if none does."""
    verdict = F.lit(None).cast("int")
    for place, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, F.lit(place)).otherwise(verdict)
    return verdict


def _base_failed() -> Column:
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every document, ``base_failed``, ``rule`` (the learned one that holds) and ``kept``."""
    stats = text_statistics(docs)
    rules = learn_rules(docs, labels)
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _base_failed().alias("base_failed"), decision_list(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` would keep, with all their columns.

    Each row emits itself or nothing, so the verdict is worked out once per row.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    rules = learn_rules(docs, labels)
    kept = ~_base_failed() & decision_list(rules).isNull()
    judged = text_statistics(rows).select(F.col("doc_id").alias("row"), kept.alias("kept"))
    return judged.select(F.inline(F.filter(F.array("row"), lambda _: F.col("kept"))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by the fixed rules and those learned from the labelled ones."""
    return judge(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
