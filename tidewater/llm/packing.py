"""Packing tokenised documents into training sequences of one fixed length.

Which lengths go together is decided on the histogram of lengths, which has at most one
entry per length whatever the corpus size. Patterns of one, two or three documents that
fill a sequence exactly are enumerated, the number of times to use each pattern is
fitted to the histogram by non-negative least squares and rounded down, and the
documents left over are packed best-fit: longest first, into the fullest sequence that
still has room.

The documents themselves never meet in one place: each is numbered among the documents
of its length, and its number tells which copy of which pattern it belongs to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.byte_tokens import END_OF_TEXT, byte_encoding, read_ranks
from tidewater.llm.texts import doc_texts, vocabulary_file
from tidewater.session import Scratch
from tidewater.sources import read_table

SEQUENCE = 1024
END_ID = 2
FIT_STEPS = 200


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """One encoder per worker process."""
    return byte_encoding(read_ranks(path), END_OF_TEXT)


def token_pieces(docs: DataFrame, ranks_path: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``size``.

    Returns ``(doc_id, piece, start, length, ids_crc32, task, place)``: only a
    document's first piece may be shorter than ``size`` if it has several, and ``place``
    numbers the pieces of one length within one task. A null text is empty; the string of
    the special token is that token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = byte_encoder(ranks_path), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for b in batches:
            rows, pieces, starts, lengths, sums, places = [], [], [], [], [], []
            for row, text in enumerate(b.column("text").to_pylist()):
                ids = encoder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                begin = 0
                for piece in range(-(-total // size)):
                    stop = (total - 1) % size + 1 + piece * size
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(begin)
                    lengths.append(stop - begin)
                    sums.append(zlib.crc32(ids[4 * begin : 4 * stop]))
                    places.append(seen[stop - begin])
                    seen[stop - begin] += 1
                    begin = stop
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int32()), pa.array(sums, pa.int64()), pa.array([task] * len(rows), pa.int32()), pa.array(places, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return doc_texts(docs).mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length int, ids_crc32 long, task int, place long"
    )


def full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill a sequence with one to three of the ``lengths``, padded with 0, longest first."""
    have = np.zeros(size + 1, bool)
    have[lengths] = True
    found = [(size, 0, 0)] if have[size] else []
    for a in lengths[::-1]:
        rest = size - a
        b = np.arange((rest + 1) // 2, min(a, rest) + 1)
        b = b[(b > 0) & have[b]]
        c = rest - b
        keep = (c == 0) | have[c]
        found += [(int(a), int(x), int(y)) for x, y in zip(b[keep], c[keep])]
    return np.array(found, np.int64).reshape(-1, 3)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern, by non-negative least squares on the histogram.

    Accelerated projected gradient steps; the matrix of patterns is never built, as each
    has three entries at most. Differences weigh in proportion to their share of a
    length, and the result is rounded down and held to what the histogram has.
    """
    if not len(patterns):
        return np.zeros(0, np.int64)
    scale = 1.0 / np.sqrt(np.maximum(histogram, 1.0))
    scale[0] = 0.0

    def used(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(patterns[:, k], x, len(histogram)) for k in range(3))

    degree = used(np.ones(len(patterns)))
    # Own step per pattern, small enough for the patterns that share its lengths.
    own = 1.0 / np.maximum((scale**2 * degree)[patterns].sum(1) * 3, 1e-12)
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(steps):
        gap = (histogram - used(ahead)) * scale**2
        new = np.maximum(0.0, ahead + own * gap[patterns].sum(1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    repeats = np.floor(x + 1e-6).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    left[0] = np.iinfo(np.int64).max
    for i in np.argsort(-x, kind="stable"):
        own_lengths, need = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        repeats[i] = min(repeats[i], *(left[own_lengths] // need))
        left[own_lengths] -= repeats[i] * need
    return repeats


def pack_rest(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit packing of the histogram ``left``, as ``(lengths of a sequence, number of such sequences)``."""
    by_room: list[dict[tuple[int, ...], int]] = [{} for _ in range(size + 1)]
    for length in range(size, 0, -1):
        todo = int(left[length])
        room = length
        while todo and room <= size:
            if not by_room[room]:
                room += 1
                continue
            held, n = by_room[room].popitem()
            used = min(n, todo)
            if n > used:
                by_room[room][held] = n - used
            new = by_room[room - length]
            new[(*held, length)] = new.get((*held, length), 0) + used
            todo -= used
        if todo:  # new sequences, each filled with as many of this length as fit
            fit = size // length
            for count, each in ((todo // fit, fit), (1, todo % fit)):
                if count and each:
                    new = by_room[size - each * length]
                    new[(length,) * each] = new.get((length,) * each, 0) + count
    return [(held, n) for room in by_room for held, n in room.items()]


def plan(histogram: np.ndarray, size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold every length as often as ``histogram[length]`` says."""
    patterns = full_patterns(np.flatnonzero(histogram), size)
    repeats = fit_repeats(histogram.astype(float), patterns)
    left = histogram.astype(np.int64).copy()
    np.subtract.at(left, patterns.ravel(), np.repeat(repeats, 3))
    left[0] = 0
    chosen = [(tuple(int(x) for x in p if x), int(n)) for p, n in zip(patterns, repeats) if n]
    return chosen + pack_rest(left, size)


def pack(docs: DataFrame, ranks_path: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Each piece of each document with the sequence that holds it and its offset there.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``. Pieces of
    a sequence lie one behind the other from offset 0. No documents, no rows.
    """
    spark = docs.sparkSession
    pieces = Scratch(spark, "packing").keep(token_pieces(docs, ranks_path, size, end_id))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(size + 1, np.int64)
    for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r.length] = r.n

    # One entry per place of a length in a pattern: the numbers from `first` on go there.
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = np.zeros(size + 1, np.int64), 0
    for held, n in plan(histogram, size):
        for length, offset in zip(held, accumulate(held, initial=0)):
            slots.setdefault(length, []).append((int(taken[length]), sequence, offset))
            taken[length] += n
        sequence += n
    tables = spark.sparkContext.broadcast({k: np.array(v, np.int64).T for k, v in slots.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, numbers = b.column("length").to_numpy(), b.column("number").to_numpy()
            sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first, begin, offset = tables.value[int(length)]
                slot = np.searchsorted(first, numbers[rows], "right") - 1
                sequences[rows] = begin[slot] + numbers[rows] - first[slot]
                offsets[rows] = offset[slot]
            kept = [b.column(c) for c in ("doc_id", "piece", "start")] + [b.column("length").cast(pa.int64()), b.column("ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences), pa.array(offsets)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(starts, ["length", "task"]).withColumn("number", F.col("before") + F.col("place"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(
        place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of ``SEQUENCE`` tokens."""
    return pack(read_table(spark, sf_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))
