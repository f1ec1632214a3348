"""Passages that repeat across documents, through a sparse suffix array.

Of all suffixes of all texts only those are kept that start at a minimiser: the eight words
with the smallest hash among any ``MIN_WORDS`` in a row. The choice depends on those words
alone, so two copies of a passage keep the same suffixes. The suffixes are sorted over the
whole cluster by the words that follow, which puts copies side by side. Comparing neighbours
tells how far each suffix matches another one to the right; where that can make up a whole
passage, the match is extended to the left.

Words are compared by 24 bits for every run of eight of them. A different word changes up to
eight runs, so only a passage's outermost word can be mistaken, once in 16 million times.

Sorted rows are compared one record batch at a time. A match that may go on in another batch
leaves one row per passage and batch, and those are compared afterwards, so that a passage
in very many documents never has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import doc_texts
from tidewater.llm.words import BASE, blocks, mix, word_hashes
from tidewater.session import Scratch
from tidewater.sources import read_table

MIN_WORDS = 50
ANCHOR_WORDS = 8
SUFFIX_ROWS = 50_000


def _smallest_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest value in each window of ``size``, the leftmost of equal ones.

    Values count by their upper 32 bits, however many there are, so that equal windows
    have the same place in any company.
    """
    if len(values) < size:
        return np.zeros(0, np.int64)
    places = np.uint64(32)
    low = (values >> places << places) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while 2 * width <= size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = size - width
    if rest:
        low = np.minimum(low[:-rest], low[rest:])
    return (low & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)


def suffixes(docs: DataFrame, min_words: int = MIN_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(start, right, doc_id, at, left)``: the suffixes at minimisers, with the words that their passages can reach.

    ``start`` is the hash of the minimiser. ``right`` and ``left`` have three bytes for each
    further run of ``anchor`` words behind and before it, and ``at`` is the word ``left`` begins with.
    """
    reach = min_words - anchor

    def slices(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
        sizes = ends - begins
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        taken = codes[np.arange(firsts[-1]) + np.repeat(begins - firsts[:-1], sizes)]
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((3 * firsts).astype(np.int32)), pa.py_buffer(taken)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in blocks(batches):
            hashes, firsts, _, _ = word_hashes(texts)
            lengths = np.diff(firsts)
            owner = np.repeat(np.arange(len(texts)), lengths)
            place = np.arange(len(hashes)) - firsts[owner]
            padded = np.concatenate([hashes, np.zeros(anchor, np.uint64)])
            grams = mix(reduce(lambda total, k: total * BASE + padded[k : k + len(hashes)], range(anchor), np.zeros(len(hashes), np.uint64)))
            codes = grams.view(np.uint8).reshape(-1, 8)[:, :3].copy()
            smallest = _smallest_in_windows(grams, reach + 1)
            whole = np.flatnonzero((lengths[owner] - place)[: len(smallest)] >= min_words)
            changes = np.flatnonzero(np.diff(smallest[whole], prepend=-1, append=-1))
            for k in range(0, len(changes) - 1, SUFFIX_ROWS):
                edges = changes[k : k + SUFFIX_ROWS + 1]
                begin, last = whole[edges[:-1]], whole[edges[1:] - 1]
                chosen = smallest[begin]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[chosen].view(np.int64)), slices(codes, chosen + 1, last + reach + 1), b.column("doc_id").take(pa.array(owner[begin])),
                     pa.array(place[begin].astype(np.int32)), slices(codes, begin, chosen)],
                    ["start", "right", "doc_id", "at", "left"],
                )

    return doc_texts(docs).where(F.col("doc_id").isNotNull()).mapInArrow(
        run, f"start long, right binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, left binary"
    )


def _codes(column: pa.Array, width: int, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """The runs of each row as a line of ``width`` numbers, counted from the minimiser outwards, and how many there are."""
    packed = column.to_pylist()
    sizes = np.array([len(p) // 3 for p in packed], np.int64)
    flat = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 3).astype(np.uint64)
    table = np.zeros((len(packed), width), np.uint64)
    columns = np.arange(width)
    table[columns >= width - sizes[:, None] if from_end else columns < sizes[:, None]] = flat @ np.array([1, 1 << 8, 1 << 16], np.uint64)
    return table[:, ::-1] if from_end else table, sizes


def _extended(begin: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of each row's first 0, 1, 2, ... numbers."""
    hashes = np.empty((len(codes), codes.shape[1] + 1), np.uint64)
    hashes[:, 0] = begin
    for k in range(codes.shape[1]):
        hashes[:, k + 1] = mix(hashes[:, k] * BASE + codes[:, k])
    return hashes


def _compare_neighbours(min_words: int, anchor: int):
    """For sorted suffixes: the stretches of words that are in passages which occur more than once.

    ``kept`` tells whether they are the first copy. It is null for passages without an
    earlier copy in this batch that may have one in another; each of them has a row with
    its hash and the number of its copies here.
    """
    reach = min_words - anchor

    def compare(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        start = b.column("start").to_numpy()
        right, after = _codes(b.column("right"), reach, False)
        differs = np.column_stack([right[1:] != right[:-1], np.ones(len(start) - 1, bool)])
        common = np.minimum(np.argmax(differs, axis=1), np.minimum(after[1:], after[:-1]))
        common[start[1:] != start[:-1]] = -1
        # Rows of other batches may match the outermost rows in full.
        to_first = np.minimum.accumulate(np.concatenate([after[:1], common]))
        to_last = np.minimum.accumulate(np.concatenate([common, after[-1:]])[::-1])[::-1]
        matched = np.maximum(np.concatenate([after[:1], common]), np.concatenate([common, after[-1:]]))

        before = pc.binary_length(b.column("left")).to_numpy() // 3
        rows = np.flatnonzero(before + matched >= reach)
        if not len(rows):
            return
        places = pa.table([b.column("doc_id").take(pa.array(rows)), b.column("at").take(pa.array(rows))], ["doc_id", "at"])
        rows = rows[pc.sort_indices(places, [("doc_id", "ascending"), ("at", "ascending")]).to_numpy()]
        b, matched, before = b.take(pa.array(rows)), matched[rows], before[rows]
        leftwards = _extended(start[rows].view(np.uint64), _codes(b.column("left"), reach, True)[0])
        rightwards = _extended(np.zeros(len(rows), np.uint64), right[rows])

        # One entry per passage of ``min_words`` words: so many runs to the left, the others to the right.
        sizes = before + matched - reach + 1
        row = np.repeat(np.arange(len(rows)), sizes)
        step = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        left, place = before[row] - step, b.column("at").to_numpy()[row] + step
        passage = mix(leftwards[row, left] + mix(rightwards[row, reach - left]))
        open_ended = np.maximum(to_first, to_last)[rows][row] >= reach - left
        ids = b.column("doc_id")
        doc = np.concatenate([[0], np.cumsum(pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False))])[row]

        order = np.argsort(passage, kind="stable")
        head = np.concatenate([[True], passage[order[1:]] != passage[order[:-1]]])
        owner = np.empty(len(row), np.int64)
        owner[order] = order[head][np.cumsum(head) - 1]
        copies = np.bincount(owner, minlength=len(row))
        # A copy that overlaps the first one, as in a word said again and again, is part of it.
        own = (doc == doc[owner]) & (place - place[owner] < min_words)
        unsure = own & open_ended
        state = np.where(~own, 2, np.where((copies[owner] > 1) & ~unsure, 1, 0))

        begins = np.flatnonzero(np.concatenate([[True], (state[1:] != state[:-1]) | (row[1:] != row[:-1])]))
        ends = place[begins] + np.diff(np.append(begins, len(row))) - 1 + min_words
        found, ends = begins[state[begins] > 0], ends[state[begins] > 0]
        for at, end, kept, window in (
            (found, ends, pa.array(state[found] == 1), pa.nulls(len(found), pa.int64())),
            (np.flatnonzero(unsure), place[unsure] + min_words, pa.nulls(int(unsure.sum()), pa.bool_()), pa.array(passage[unsure].view(np.int64))),
        ):
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row[at])), pa.array(place[at].astype(np.int32)), pa.array(end.astype(np.int32)), kept, window, pa.array(copies[at])],
                ["doc_id", "first", "end", "kept", "window", "copies"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield from compare(b)

    return run


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping stretches of each document as disjoint ones; words with an earlier copy are not ``kept``."""
    for b in batches:
        spans = b.column("spans")
        doc, flat = np.repeat(np.arange(b.num_rows), spans.value_lengths().to_numpy()), spans.flatten()
        first, end, kept = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        doc, at = np.concatenate([doc, doc]), np.concatenate([first, end])
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        repeats, keeps = (np.cumsum(np.concatenate([x, -x])[order]) for x in ((~kept).astype(np.int64), kept.astype(np.int64)))
        state = np.where(repeats > 0, 2, np.where(keeps > 0, 1, 0))
        last = np.append((at[1:] != at[:-1]) | (doc[1:] != doc[:-1]), True)
        doc, at, state = doc[last], at[last], state[last]
        change = np.flatnonzero(np.diff(state, prepend=0))
        doc, at, state = doc[change], at[change], state[change]
        some = np.flatnonzero(state)
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id").take(pa.array(doc[some])), pa.array(at[some]), pa.array(at[some + 1]), pa.array(state[some] == 1)],
            ["doc_id", "first", "end", "kept"],
        )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, first, end, kept)``: stretches of words that occur again, here or in another document.

    ``first`` and ``end`` count the words of the text, ``end`` exclusive. Words are ``kept``
    where no passage around them has an earlier copy, by document id and place; so a passage
    can be kept in part, where an earlier document has the rest. Null and short texts have
    none, and rows without an id are left out.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Document and place only deal the copies of one passage over several ranges.
    ordered = suffixes(docs, min_words, anchor).repartitionByRange("start", "right", "doc_id", "at").sortWithinPartitions("start", "right")
    compared = scratch.keep(ordered.mapInArrow(
        _compare_neighbours(min_words, anchor), f"doc_id {id_type}, first int, end int, kept boolean, window long, copies long"))

    # At most a few rows per batch have the same window.
    same = Window.partitionBy("window")
    unsure = compared.where("window is not null").withColumn("owner", F.min(F.struct("doc_id", "first")).over(same))
    own = (F.col("doc_id") == F.col("owner.doc_id")) & (F.col("first") - F.col("owner.first") < min_words)
    settled = unsure.withColumn("copies", F.sum("copies").over(same)).where("copies > 1").withColumn("kept", own)
    found = compared.where("window is null").select("doc_id", "first", "end", "kept").union(settled.select("doc_id", "first", "end", "kept"))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end", "kept")).alias("spans"))
    return spans.mapInArrow(_join_stretches, f"doc_id {id_type}, first int, end int, kept boolean")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that an earlier document, or earlier place, has too.

    Whole words are cut with the blanks behind them. All rows and other columns stay.
    """
    extra = repeated_passages(docs).where(~F.col("kept")).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "end"))).alias("cuts")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("row").field("text").to_pylist()
            for i, cuts in enumerate(b.column("cuts").to_pylist()):
                if cuts and texts[i] is not None:
                    text = texts[i].encode()
                    _, _, starts, _ = word_hashes([text])
                    starts, parts, at = [*starts.tolist(), len(text)], [], 0
                    for cut in cuts:
                        parts.append(text[at : starts[cut["first"]]])
                        at = max(at, starts[cut["end"]])
                    texts[i] = b"".join([*parts, text[at:]]).decode()
            row = b.column("row")
            fields = [pa.array(texts, pa.string()) if f.name == "text" else row.field(k) for k, f in enumerate(row.type)]
            yield pa.RecordBatch.from_arrays(fields, [f.name for f in row.type])

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_id"))
    joined = rows.join(extra, F.col("_id") == F.col("doc_id"), "left").select("row", "cuts")
    return joined.mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that repeat, over all documents."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))
