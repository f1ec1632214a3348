"""How two tokenizers cut the same text: groups of tokens that match, and their links.

Where a token of each tokenizer ends at the same byte, both texts can be cut; the tokens
between two such cuts form a group. Two tokens are linked where their bytes overlap.

Many documents are copies, so equal texts are brought together first. Each distinct text
is tokenised and aligned once, its pairs of linked ids count as often as the text
occurs, and every document gets the measures of its text.

Some pairs of ids occur in nearly every text, and some texts are copied many times. Such
keys are joined by broadcasting them: a key that holds at least one ``FREQUENT``-th of a
total is one of at most ``FREQUENT``. All others are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.byte_tokens import byte_encoding, read_ranks
from tidewater.llm.texts import doc_texts, vocabulary_file
from tidewater.llm.words import blocks
from tidewater.session import Scratch
from tidewater.sources import read_table

FREQUENT = 200_000
FREQUENT_TEXTS = 10_000
BLOCK_BYTES = 1 << 20
LINK_TYPE = pa.struct([("pair", pa.int64()), ("links", pa.int64())])


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a piece model (B)."""

    def __init__(self, ranks_path: str, model_path: str) -> None:
        ranks = read_ranks(ranks_path)
        self.a = byte_encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.size_a, self.size_b = len(self.bytes_a), len(self.bytes_b)
        self.lengths_a = np.array([len(t) for t in self.bytes_a])
        self.lengths_b = np.array([len(t) for t in self.bytes_b])
        #: Each id as text with what follows it: inside a group, or at the end of its side of the group.
        self.written = [f"{i}{mark}".encode() for i in range(self.size_a) for mark in ",|"]
        self.written += [f"{i}{mark}".encode() for i in range(self.size_b) for mark in ",;"]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text; none where the tokens do not spell the text with a space before it."""
        both = [self.a.encode_ordinary(" " + t) for t in texts], self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            spelled = (b"".join(map(names.__getitem__, ids[i])) for names, ids in zip((self.bytes_a, self.bytes_b), both))
            if not text or any(s != whole for s in spelled):
                both[0][i] = both[1][i] = []
        return both

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Measures of each text, and its distinct pairs of linked ids with their number of links."""
        ids_a, ids_b = self.tokens(texts)
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in (ids_a, ids_b))
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (ids_a, ids_b))
        # All texts lie one after another, so a byte position belongs to one text.
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        stops = np.append(0, ends_a)[np.cumsum(n_a)]
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        shared = np.append(ends[1:] == ends[:-1], False)
        cuts, parts = ends[shared], ends[~shared]
        n_groups, n_links = (np.diff(np.searchsorted(at, stops, "right"), prepend=0) for at in (cuts, parts))

        # Both sides can only change at a part's end, so each part is one link.
        pairs = a[np.searchsorted(ends_a, parts)] * self.size_b + b[np.searchsorted(ends_b, parts)]
        span = self.size_a * self.size_b
        keys, links = np.unique(np.repeat(np.arange(len(texts)), n_links) * span + pairs, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * span)
        held = pa.StructArray.from_arrays([pa.array(keys % span), pa.array(links, pa.int64())], fields=list(LINK_TYPE))

        digests = self._group_digests(a, b, ends_a, ends_b, cuts, np.cumsum(n_a + n_b))
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links}
        return {k: pa.array(v, pa.int64()) for k, v in counts.items()} | {
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), held),
        }

    def _group_digests(self, a, b, ends_a, ends_b, cuts, stops) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        before_b = np.append(0, np.searchsorted(ends_b, cuts, "right"))[group_a]
        before_a = np.searchsorted(ends_a, cuts, "right")[group_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b] = 2 * a + (cuts[group_a] == ends_a)
        order[np.arange(len(b)) + before_a] = 2 * (self.size_a + b) + (cuts[group_b] == ends_b)
        digests, begin = [], 0
        for stop in stops.tolist():
            groups = b"".join(map(self.written.__getitem__, order[begin:stop].tolist()))
            digests.append(sha256(groups[:-1]).hexdigest() if groups else "")
            begin = stop
        return digests


@lru_cache(maxsize=1)
def aligner(ranks_path: str, model_path: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(ranks_path, model_path)


def align_texts(texts: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Measures and linked pairs of every row of ``texts (text, copies)``, with the text's digest in its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, raw in blocks(batches, size=BLOCK_BYTES):
            found = aligner(ranks_path, model_path).align([t.decode() for t in raw])
            digests = pa.array([sha256(t).digest() for t in raw], pa.binary())
            yield pa.RecordBatch.from_arrays([digests, b.column("copies"), *found.values()], ["digest", "copies", *found])

    return texts.mapInArrow(
        run,
        "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<struct<pair: long, links: long>>",
    )


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``(pair, count, best)``: links of each pair in all documents, and whether no other pair of its B id has more."""
    links = aligned.select("copies", F.inline("pairs"))
    counts = links.groupBy("pair").agg(F.sum(F.col("copies") * F.col("links")).alias("count"))
    same_b = Window.partitionBy(F.col("pair") % size_b)
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def pair_measures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``(text_id, n_best, count_sum)``: what each text's links count in the whole corpus."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * FREQUENT >= F.lit(total).cast("decimal(38,0)")
    links = aligned.select("text_id", F.inline("pairs"))
    frequent = F.broadcast(counts.where(often))
    joined = [links.join(frequent, "pair"), links.join(frequent, "pair", "left_anti").join(counts.where(~often), "pair")]
    sums = [F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")]
    parts = [part.groupBy("text_id").agg(*sums) for part in joined]
    return parts[0].unionByName(parts[1]).groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Alignment measures of every row of ``docs (doc_id, text)``.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``:
    tokens of each side, groups, links, links whose pair is the most frequent one of its
    B id in all documents (ties included), the summed counts of the links' pairs, and a
    digest of the groups. Special tokens inside a text are plain text. Null and empty
    texts, and texts that a tokenizer does not give back unchanged, have zeros and an
    empty digest. Repeated rows each count, and each get a row.
    """
    scratch = Scratch(docs.sparkSession, "token-alignment")
    texts = doc_texts(docs)
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies"))
    aligned = align_texts(distinct, ranks_path, model_path).withColumn("text_id", F.monotonically_increasing_id())
    aligned = scratch.keep(aligned)
    size_b = sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size()
    counts = scratch.keep(pair_counts(aligned, size_b))
    measures = scratch.keep(
        aligned.drop("pairs").join(pair_measures(aligned, counts), "text_id", "left").drop("text_id").fillna(0, ["n_best", "count_sum"])
    )
    scratch.drop(aligned, counts)

    total = measures.agg(F.sum("copies")).first()[0] or 0
    copied = F.col("copies") * FREQUENT_TEXTS >= total
    keys = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    frequent = F.broadcast(measures.where(copied))
    rest = keys.join(frequent, "digest", "left_anti").join(measures.where(~copied), "digest")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return keys.join(frequent, "digest").select(columns).unionByName(rest.select(columns))


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents under the 50k byte vocabulary (A) and the 32k piece vocabulary (B)."""
    docs = read_table(spark, sf_dir, "documents")
    return align_tokenizers(docs, vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model"))
