"""Near-duplicate documents through DartMinHash signatures and banded joining.

A document is a weighted set of five-word runs. Darts are thrown at the plane of
elements, weights and ranks by hashing alone, so all documents see the same darts; a
document keeps those that land below its own weights. Each dart belongs to one
coordinate of the signature, and the dart of the lowest rank there is kept. Two
documents agree in a coordinate with probability equal to their weighted Jaccard
similarity, and a signature costs time in proportion to the document's length plus the
signature's, not their product.

Documents that agree in a whole band of coordinates share a bucket. The sketches of a
bucket's texts are compared on whole arrays, and only pairs that would join two classes
leave the task: first one for each class that a text can join, later those few that the
sketches alone cannot decide. Their texts are then compared run by run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import merge_labels
from tidewater.llm.texts import doc_texts
from tidewater.llm.words import blocks, mix, runs, word_hashes
from tidewater.session import Scratch
from tidewater.sources import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
ESTIMATE_SLACK = 0.2
#: 64-bit words of a text's parity sketch.
PARITY_WORDS = 32
#: Larger buckets are compared in parts of about so many texts, two parts at a time.
PART_TEXTS = 1024


def dart_signatures(elements: np.ndarray, weights: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for each weighted set; set ``i`` is ``elements[firsts[i]:firsts[i + 1]]``.

    Weights are positive; elements are distinct within a set. An empty set gets zeros.
    """
    n_sets = len(firsts) - 1
    owner = np.repeat(np.arange(n_sets), np.diff(firsts))
    total = np.bincount(owner, weights, n_sets)
    # One region of height 1 per started unit of weight.
    units = np.ceil(weights).astype(np.int64)
    unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    seeds = mix(np.repeat(elements, units) + mix(unit.astype(np.uint64)))
    height = np.repeat(weights, units) - unit
    owner = np.repeat(owner, units)
    signature = np.zeros(n_sets * size, np.uint64)
    # So many darts fill all coordinates of most sets; the others look at higher ranks.
    reach = (size * np.log(size) + 2 * size) / np.maximum(total, 1e-300)
    todo = total > 0
    while todo.any():
        at = np.flatnonzero(todo[owner])
        best = np.full(n_sets * size, np.inf)
        rank, state = np.zeros(len(at)), seeds[at]
        while len(at):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank <= reach[owner[at]]
            at, rank, state = at[near], rank[near], state[near]
            dart = mix(state ^ np.uint64(0xD1B54A32D192ED03))
            lands = (dart >> np.uint64(40)).astype(np.float64) * 2.0**-24 < height[at]
            slot = owner[at[lands]] * size + (dart[lands] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            low, name = rank[lands], dart[lands]
            np.minimum.at(best, slot, low)
            won = best[slot] == low
            signature[slot[won]] = name[won]
        todo &= np.isinf(best.reshape(n_sets, size)).any(1)
        reach[todo] *= 2
    return signature.reshape(n_sets, size)


def _distinct_runs(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct word runs, where they begin, and a digest of each text's words."""
    hashes, firsts, _, _ = word_hashes(texts)
    elements, begins = runs(hashes, firsts, n)
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    place = np.arange(len(hashes)) - np.repeat(firsts[:-1], np.diff(firsts))
    mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + mix(place.astype(np.uint64))))])
    return elements[new], np.searchsorted(owner[new], np.arange(len(texts) + 1)), mixed[firsts[1:]] - mixed[firsts[:-1]]


def parity_sketches(elements: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One bit for each bin of hashes, set where it holds an odd number of the set's elements.

    Two sets differ in at least as many elements as their sketches in bits.
    """
    sketch = np.zeros((len(firsts) - 1) * PARITY_WORDS, np.uint64)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    word = (elements >> np.uint64(32)).astype(np.int64) % PARITY_WORDS
    np.bitwise_xor.at(sketch, owner * PARITY_WORDS + word, np.uint64(1) << (elements & np.uint64(63)))
    return sketch.reshape(-1, PARITY_WORDS)


def signatures(docs: DataFrame, run_words: int = RUN_WORDS, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``(doc_id, words, bands, size, sketch)`` of each document.

    ``words`` is a digest of the words, ``bands`` has one hash per band, ``size`` counts the
    distinct runs, and ``sketch`` is their parity sketch and a byte per coordinate.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in blocks(batches):
            elements, firsts, digests = _distinct_runs(texts, run_words)
            found = dart_signatures(elements, np.ones(len(elements)), firsts, bands * rows)
            keys = np.zeros((len(texts), bands), np.uint64)
            for k in range(rows):
                keys = mix(keys + found.reshape(len(texts), bands, rows)[:, :, k])
            keys = mix(keys + np.arange(bands, dtype=np.uint64))
            sizes = np.diff(firsts)
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
            sketches = np.column_stack([parity_sketches(elements, firsts).view(np.uint8), found.astype(np.uint8)])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(digests.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[sizes > 0].view(np.int64).ravel())),
                 pa.array(sizes.astype(np.int32)), pa.array([s.tobytes() for s in sketches], pa.binary())],
                ["doc_id", "words", "bands", "size", "sketch"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return doc_texts(docs).mapInArrow(run, f"doc_id {id_type}, words long, bands array<long>, size int, sketch binary")


def _likely(similarity: float, every: bool) -> Callable:
    """For texts sorted by bucket: pairs ``(a, b)`` of different labels that can be similar.

    Either every such pair, or only as many as it takes to connect the labels.
    """

    def compare(t: pa.Table) -> pa.RecordBatch:
        bucket, node, size = (t[c].to_numpy() for c in ("bucket", "node", "size"))
        sketch = np.frombuffer(b"".join(t["sketch"].to_pylist()), np.uint8).reshape(len(node), -1)
        parity, coordinates = sketch[:, : 8 * PARITY_WORDS].copy().view(np.uint64), sketch[:, 8 * PARITY_WORDS :]
        names, own = np.unique(t["label"].to_numpy(), return_inverse=True)
        parent = np.arange(len(names))
        first = np.searchsorted(bucket, bucket)
        place = np.arange(len(node)) - first
        found, step, rest = [], 0, np.flatnonzero(place > 0)
        while len(rest):
            # Each bucket's next text against all behind it.
            one = first[rest] + step
            apart = own[one] != own[rest]
            one, two = one[apart], rest[apart]
            differ = np.bitwise_count(parity[one] ^ parity[two]).sum(1, dtype=np.int64)
            near = differ * (1 + similarity) <= (size[one] + size[two]) * (1 - similarity) + 1e-6
            one, two = one[near], two[near]
            near = (coordinates[one] == coordinates[two]).mean(1) >= similarity - ESTIMATE_SLACK
            one, two = one[near], two[near]
            if not every and len(one):
                joins = np.zeros(len(one), bool)
                for i, (x, y) in enumerate(zip(own[one].tolist(), own[two].tolist())):
                    while parent[x] != x:
                        x = parent[x]
                    while parent[y] != y:
                        y = parent[y]
                    joins[i] = x != y
                    parent[max(x, y)] = min(x, y)
                one, two = one[joins], two[joins]
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                own = parent[own]
            found.append(np.column_stack([node[one], node[two]]))
            step += 1
            rest = rest[place[rest] > step]
        pairs = np.unique(np.sort(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            if b.num_rows:
                # The last bucket may go on in the next batch.
                held = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
                bucket = held["bucket"].to_numpy()
                whole = int(np.searchsorted(bucket, bucket[-1]))
                if whole:
                    yield compare(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None:
            yield compare(held)

    return run


def _texts_of(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, run_words: int) -> DataFrame:
    """``(node, text)`` of the texts in ``pairs``, where ``nodes`` tells a document that has them."""

    def own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An id may have several texts.
        for b, texts in blocks(batches):
            yield b.filter(pa.array(_distinct_runs(texts, run_words)[2].view(np.int64) == b.column("node").to_numpy()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")
    found = doc_texts(docs).join(wanted.hint("merge"), "doc_id").select("doc_id", "node", "text")
    return found.dropDuplicates(["doc_id", "node", "text"]).mapInArrow(own_text, found.schema).select("node", "text")


def _in_parts(members: DataFrame) -> DataFrame:
    """``members (bucket, n, ...)`` with buckets of very many texts cut into parts; each two parts meet in a bucket of their own."""
    parts = F.ceil(F.col("n") / PART_TEXTS).cast("int")
    cut = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    others = F.when(F.col("parts") <= 2, F.array(F.lit(-1))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    met = cut.withColumn("other", F.explode(others))
    name = F.when(F.col("other") < 0, F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
    return met.withColumn("bucket", name).drop("n", "parts", "part", "other")


def _similar(pairs: DataFrame, texts: DataFrame, run_words: int, least: float) -> DataFrame:
    """The pairs whose texts share at least ``least`` of their distinct word runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep, before, one = [], None, None
            for x, y in zip(b.column("ta").to_pylist(), b.column("tb").to_pylist()):
                if x != before:
                    before, one = x, _distinct_runs([x.encode()], run_words)[0]
                two = _distinct_runs([y.encode()], run_words)[0]
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(shared >= least * (len(one) + len(two) - shared))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("b", "tb").hint("merge"), "b").join(texts.toDF("a", "ta").hint("merge"), "a").select("a", "b", "ta", "tb")
    return both.mapInArrow(run, pairs.select("a", "b").schema)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, run_words: int = RUN_WORDS) -> DataFrame:
    """``(doc_id, class_id)``: documents joined by chains of similar texts share a class.

    Two texts are similar if they have ``similarity`` of their distinct word runs in
    common. ``class_id`` is the smallest id of the class. Texts with the same words are
    always one class, those without any word (null, empty, blank) among them. Each id
    is listed once; rows without an id are left out.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.where(F.col("doc_id").isNotNull())
    signed = scratch.keep(signatures(docs, run_words))
    # Texts with the same words are one node, named by the digest of the words.
    one = F.min_by(F.struct("bands", "size", "sketch"), "doc_id")
    nodes = scratch.keep(signed.groupBy(F.col("words").alias("node")).agg(F.min("doc_id").alias("doc_id"), one.alias("s")).select("node", "doc_id", "s.*"))
    in_bands = nodes.select("node", F.explode("bands").alias("bucket")).repartition("bucket")
    shared = in_bands.groupBy("bucket").agg(F.count("node").alias("n")).where("n > 1")
    members = scratch.keep(in_bands.join(shared.hint("merge"), "bucket"))
    sketches = nodes.select("node", "size", "sketch")
    labels = scratch.keep(nodes.select("node", F.col("node").alias("label")))

    pairs = None
    for every in (False, True):
        named = members.withColumn("label", F.col("node"))
        if every:
            named = members.join(labels.hint("merge"), "node")
            mixed = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
            named = named.join(mixed.select("bucket"), "bucket", "left_semi")
        met = _in_parts(named.join(sketches.hint("merge"), "node")).select("bucket", "node", "label", "size", "sketch")
        likely = met.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(_likely(similarity, every), "a long, b long").distinct()
        pairs = scratch.keep(likely.join(pairs, ["a", "b"], "left_anti") if every else likely)
        texts = scratch.keep(_texts_of(pairs, nodes, docs, run_words))
        links = scratch.keep(_similar(pairs, texts, run_words, similarity))
        labels = merge_labels(labels, links, scratch)
        scratch.drop(texts)

    named = scratch.keep(nodes.select("node", "doc_id").join(labels.hint("merge"), "node"))
    scratch.drop(members, nodes)
    classes = named.join(named.groupBy("label").agg(F.min("doc_id").alias("class_id")), "label").select(F.col("node").alias("words"), "class_id")
    return signed.select("doc_id", "words").join(classes.hint("merge"), "words").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that have a smaller id in their class; all columns stay."""
    extra = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
