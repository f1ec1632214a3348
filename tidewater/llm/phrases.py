"""Phrases whose words belong together, grown word by word from the best-scoring pairs.

A phrase of ``a`` occurrences that is cut into a first part of ``l`` and a rest of ``r``
occurrences scores ``2000000 * a / (l + r)``; its lowest-scoring cut counts. Longer
phrases are rarer than the part they begin with, so a part with ``p`` occurrences whose
first word has ``w`` bounds the score of all phrases it begins: ``2000000 * p / (w + p)``.
The same holds for the part a phrase ends with.

The search goes best first. A cut-off score per language admits the best pairs; only
phrases that begin or end with a part whose bound reaches the cut-off are counted. If
fewer than the wanted number of phrases at or above the cut-off survive in a language,
the cut-off is lowered and more is grown. What survives above it is then complete.

Each step counts one more word per phrase in a pass over all texts. A bitmap of fixed
size tells the tasks which parts to grow: a chance match there costs a needless count,
never a missing or a wrong one. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import BASE, blocks, mix, word_hashes
from tidewater.operators.ranking import top_k_per_group
from tidewater.session import Scratch
from tidewater.sources import read_table

MIN_COUNT = 30
PER_LANGUAGE = 2000
LONGEST = 4
#: Candidates admitted per language at first, and by how many times more in each further wave.
FIRST_WAVE, WAVE_GROWTH = 2, 8
MAP_BITS = 26
SCALE = 2_000_000
# A-Z in lower case, and the marks that end a piece as line breaks.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n")
_BREAK = np.isin(np.arange(256), [10, 11, 12, 13])


class Words:
    """The words of a block of texts: their hashes with the language mixed in, and the piece each is in."""

    def __init__(self, texts: list[bytes], langs: list[str]) -> None:
        self.texts = [t.translate(FOLD) for t in texts]
        hashes, firsts, self.starts, self.ends = word_hashes(self.texts)
        self.counts = np.diff(firsts)
        self.firsts = firsts
        seeds, _, _, _ = word_hashes([lang.encode().hex().encode() or b"-" for lang in langs])
        self.keys = mix(hashes + np.repeat(seeds, self.counts))
        joined = np.frombuffer(b"\n".join(self.texts) + b"\n", np.uint8)
        begins = np.cumsum([0] + [len(t) + 1 for t in self.texts])[:-1]
        self.piece = np.cumsum(_BREAK[joined])[self.starts + np.repeat(begins, self.counts)]

    def phrases(self, n: int) -> np.ndarray:
        """Numbers of the words that begin ``n`` words of one piece."""
        last = len(self.keys) - n + 1
        return np.flatnonzero(self.piece[:last] == self.piece[n - 1 :]) if last > 0 else np.zeros(0, int)


def phrase_keys(words: list[np.ndarray]) -> np.ndarray:
    """One hash per phrase, given its first, second, ... words."""
    key = np.zeros(len(words[0]), np.uint64)
    for part in words:
        key = mix(key * BASE + part)
    return key


class PartMap:
    """A set of phrases as a bitmap of fixed size, shared with all tasks; it may hold more than it was given."""

    def __init__(self, phrases: DataFrame, columns: list[str]) -> None:
        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                place = phrase_keys([b.column(c).to_numpy().view(np.uint64) for c in columns]) >> np.uint64(64 - MAP_BITS)
                bits = np.uint64(1) << (place & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], ["slot", "bits"])

        slots = phrases.select(columns).mapInArrow(places, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        bitmap = np.zeros(1 << (MAP_BITS - 6), np.uint64)
        bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
        self.shared = phrases.sparkSession.sparkContext.broadcast(bitmap)

    def holds(self, words: list[np.ndarray]) -> np.ndarray:
        place = phrase_keys(words) >> np.uint64(64 - MAP_BITS)
        return (self.shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, w1, count)`` of every word; ``w1`` is its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, raw in blocks(batches):
            langs = b.column("lang").to_pylist()
            words = Words(raw, langs)
            keys, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
            doc = np.searchsorted(words.firsts, first, "right") - 1
            found = [words.texts[d][s:e] for d, s, e in zip(doc.tolist(), words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[d] for d in doc.tolist()], pa.string()), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "word", "w1", "count"],
            )

    rows = texts.mapInArrow(run, "lang string, word string, w1 long, count long")
    return rows.groupBy("lang", "word", "w1").agg(F.sum("count").alias("count"))


def phrase_counts(texts: DataFrame, n: int, begins: PartMap, ends: PartMap, both: bool = False) -> DataFrame:
    """``(w1, ..., wn, count)`` of frequent phrases of ``n`` words whose first or last ``n - 1`` words (or both) are wanted."""
    names = word_columns(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, raw in blocks(batches):
            words = Words(raw, b.column("lang").to_pylist())
            at = words.phrases(n)
            parts = [words.keys[at + i] for i in range(n)]
            head, tail = begins.holds(parts[:-1]), ends.holds(parts[1:])
            wanted = head & tail if both else head | tail
            parts = [p[wanted] for p in parts]
            _, first, counts = np.unique(phrase_keys(parts), return_index=True, return_counts=True)
            columns = [pa.array(p[first].view(np.int64)) for p in parts]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*names, "count"])

    schema = ", ".join(f"{c} long" for c in [*names, "count"])
    return texts.mapInArrow(run, schema).groupBy(names).agg(F.sum("count").alias("count")).where(F.col("count") >= MIN_COUNT)


def word_columns(n: int, first: int = 1) -> list[str]:
    return [f"w{i}" for i in range(first, first + n)]


def quotient(part: Column, left: Column, right: Column) -> Column:
    """``SCALE * part / (left + right)`` rounded down, exact where the product passes 64 bits."""
    wide = "decimal(19,0)"
    product = F.lit(SCALE).cast("decimal(7,0)") * part.cast(wide)
    return F.call_function("div", product, left.cast(wide) + right.cast(wide))


def score_phrases(counts: DataFrame, parts: DataFrame, n: int) -> DataFrame:
    """Scores of phrases of ``n`` words, and the bounds for longer ones that begin or end with them.

    ``parts`` holds the phrases one word shorter. ``heads`` and ``tails`` list how often
    a phrase's first and last 1, 2, ... words occur. A phrase whose parts were not all
    counted cannot reach the cut-off and is left out.
    """
    names, shorter = word_columns(n), word_columns(n - 1)
    head = parts.select("lang", *shorter, F.concat("heads", F.array("count")).alias("heads"))
    tail = parts.select(*(F.col(a).alias(b) for a, b in zip(shorter, names[1:])), F.concat("tails", F.array("count")).alias("tails"))
    cuts = [
        F.struct(quotient(F.col("count"), F.col("heads")[k - 1], F.col("tails")[n - k - 1]).alias("score"), F.lit(k).alias("k"),
                 F.col("heads")[k - 1].alias("l"), F.col("tails")[n - k - 1].alias("r"))
        for k in range(1, n)
    ]
    return counts.join(head, names[:-1]).join(tail, names[1:]).select(
        "lang", *names, "count", "heads", "tails", F.array_min(F.array(*cuts)).alias("cut"),
        quotient(F.col("count"), F.col("heads")[0], F.col("count")).alias("begin_bound"),
        quotient(F.col("count"), F.col("tails")[0], F.col("count")).alias("end_bound"),
    ).select("*", "cut.score", "cut.l", "cut.r").drop("cut")


def cut_offs(pairs: DataFrame, wanted: int) -> DataFrame:
    """``(lang, cut_off)``: the score that the best ``wanted`` pairs of each language reach, from a histogram of scores."""
    better = Window.partitionBy("lang").orderBy(F.desc("score"))
    reached = pairs.groupBy("lang", "score").agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(better))
    return reached.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("n") >= wanted, F.col("score"))), F.lit(0)).alias("cut_off"))


def not_absorbed(phrases: DataFrame, longer: DataFrame, n: int) -> DataFrame:
    """The phrases of ``n`` words that no longer phrase takes along in at least 80 % of their places.

    Any longer one contains one that is a single word longer and at least as frequent.
    """
    names = word_columns(n)
    around = [longer.select(*(F.col(a).alias(b) for a, b in zip(word_columns(n, at), names)), "count") for at in (1, 2)]
    most = around[0].unionByName(around[1]).groupBy(names).agg(F.max("count").alias("longer"))
    return phrases.join(most, names, "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("count").cast("decimal(19,0)") * 80)
    )


def settled_phrases(texts: DataFrame, pairs: DataFrame, wanted: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """All surviving phrases that reach their language's cut-off, and the cut-offs."""
    limits = scratch.keep(cut_offs(pairs, wanted))
    level, reaching, raw = pairs, [], []
    for n in range(2, LONGEST + 1):
        bounded = level.join(limits, "lang")
        reaching.append(bounded.where("score >= cut_off").select("lang", *word_columns(n), "count", "l", "r", "score"))
        if n == LONGEST:
            break
        maps = [PartMap(bounded.where(f"{side}_bound >= cut_off"), word_columns(n)) for side in ("begin", "end")]
        raw.append(scratch.keep(phrase_counts(texts, n + 1, *maps)))
        level = scratch.keep(score_phrases(raw[-1], level, n + 1))
    found = [not_absorbed(p, longer, n) for n, (p, longer) in enumerate(zip(reaching, raw), 2)] + reaching[-1:]
    columns = ["lang", "count", "l", "r", "score"]
    rows = [
        p.select(*columns, *(F.col(w) if i < n else F.lit(None).cast("long").alias(w) for i, w in enumerate(word_columns(LONGEST))))
        for n, p in enumerate(found, 2)
    ]
    survivors = rows[0]
    for more in rows[1:]:
        survivors = survivors.unionByName(more)
    return scratch.keep(survivors), limits


def mine_phrases(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best ``per_language`` phrases of 2 to 4 words of each language.

    Reads ``docs (text, lang)``; null texts are empty, a null language is ``und``, and
    repeated rows count each time. Letters A-Z are lower-cased. Phrases stay between
    punctuation marks and line ends, occur at least ``MIN_COUNT`` times, and are left out
    where a longer phrase holds at least 80 % of their occurrences. Returns ``(lang, rank,
    phrase, a, l, r, n, score)``: occurrences of the phrase, of the two parts of its
    lowest-scoring cut, and of all words of the language. Ties go to the more frequent
    phrase, then to the first in byte order.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = scratch.keep(word_counts(texts))
    frequent = words.where(F.col("count") >= MIN_COUNT)
    none = F.array().cast("array<bigint>")
    singles = frequent.select("lang", "w1", "count", none.alias("heads"), none.alias("tails"))
    known = PartMap(frequent, ["w1"])
    pairs = scratch.keep(score_phrases(phrase_counts(texts, 2, known, known, both=True), singles, 2))

    wanted = FIRST_WAVE * per_language
    while True:
        survivors, limits = settled_phrases(texts, pairs, wanted, scratch)
        enough = survivors.groupBy("lang").agg(F.count("*").alias("n"))
        open_languages = limits.where("cut_off > 0").join(enough, "lang", "left").where(F.coalesce("n", F.lit(0)) < per_language)
        if open_languages.isEmpty():
            break
        wanted *= WAVE_GROWTH

    named = survivors
    for w in word_columns(LONGEST):
        named = named.join(frequent.select(F.col("w1").alias(w), F.col("word").alias(f"{w}_text")), w, "left")
    phrase = F.concat_ws(" ", *(f"{w}_text" for w in word_columns(LONGEST)))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    named = named.withColumn("phrase", phrase)
    best = top_k_per_group(named, ["lang"], [F.desc("score"), F.desc("count"), F.asc("phrase")], per_language)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language in ``documents`` whose words belong together most."""
    return mine_phrases(read_table(spark, sf_dir, "documents"))
