"""Encoding texts with a lower-casing word BPE tokenizer through a lexicon of frequent words.

The frequent words of a corpus are compiled into a minimal acyclic automaton: words
share their beginnings and their endings, and the number of words that branch off
before a word on its path is its place in the list of outputs, its token ids. The
automaton is a few flat arrays in one file, which every executor receives once and its
workers map into memory. Words outside it are merged by the tokenizer's own rules.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from tempfile import mkdtemp

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.texts import WordMemo, doc_texts, vocabulary_file
from tidewater.operators.ranking import most_frequent
from tidewater.session import materialize
from tidewater.sources import read_table

LEXICON_WORDS = 100_000
#: Letters that lower-casing leaves whole, and a run of marks: the tokenizer splits such a word there and nowhere else.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([#*$%&.,;:!?)\"]*)")


class WordMerger:
    """The tokenizer's own treatment of single words: clean, split, then merge."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.ids = self.tokenizer.get_vocab()
        self.names = {i: w for w, i in self.ids.items()}
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def parts(self, word: str) -> list[str]:
        """The lower-cased parts that are encoded on their own, in the tokenizer's byte letters."""
        clean = self.tokenizer.normalizer.normalize_str(word)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)]

    def merge(self, part: str) -> list[int]:
        """Token ids of one part, by the tokenizer's merge rules."""
        return [t.id for t in self.model.tokenize(part)]


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> dict[str, np.ndarray]:
    """A minimal acyclic automaton of ``(word, ids)`` entries as flat arrays.

    Words are added in order; once a word leaves a branch, the branch is complete and is
    replaced by an equal state if there is one already, which joins common endings.
    Edges are sorted by ``state * 256 + byte``. Each has its target and the number of
    words that come before those behind it, so the sum along a path numbers the words.
    """
    entries = sorted(dict(entries).items())
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    sizes: list[int] = []

    def close(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            sizes.append(node[0] + sum(sizes[t] for _, t in node[1]))
        return known[key]

    path: list[list] = [[False, []]]
    before = b""
    for word, _ in [*entries, (b"", [])]:
        same = len(os.path.commonprefix([before, word]))
        for i in range(len(before), same, -1):
            done = close(path.pop())
            path[-1][1].append((before[i - 1], done))
        path += [[False, []] for _ in word[same:]]
        if word:
            path[-1][0] = True
        before = word
    root = close(path[0])
    edges = []
    for state, (final, own) in enumerate(states):
        skipped = int(final)
        for byte, target in own:
            edges.append((state * 256 + byte, target, skipped))
            skipped += sizes[target]
    edges.sort()
    table = np.array(edges, np.int64).reshape(-1, 3)
    lengths = [len(ids) for _, ids in entries]
    return {
        "head": np.array([root, len(edges), len(states), len(entries)], np.int64),
        "keys": table[:, 0], "targets": table[:, 1], "skips": table[:, 2],
        "final": np.array([f for f, _ in states], np.int64),
        "begins": np.cumsum([0, *lengths], dtype=np.int64),
        "ids": np.array([i for _, ids in entries for i in ids], np.int64),
    }


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int64, "r")
        root, edges, states, words = map(int, data[:4])
        parts = np.split(data[4:], np.cumsum([edges, edges, edges, states, words + 1]))
        # Plain views of the mapped file: slices of a memmap object cost ten times as much.
        self.keys, self.targets, self.skips, self.final, self.begins, self.ids = map(np.asarray, parts)
        self.root = root

    @staticmethod
    def write(arrays: dict[str, np.ndarray], path: str) -> None:
        np.concatenate(list(arrays.values())).tofile(path)

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """The ids of each word, None for words it lacks; all words take each step together."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        going = np.flatnonzero(lengths > 0)
        for step in range(int(lengths.max())):
            going = going[lengths[going] > step]
            if not len(going):
                break
            wanted = state[going] * 256 + letters[starts[going] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[edge] == wanted
            state[going[~found]] = -1
            going, edge = going[found], edge[found]
            number[going] += self.skips[edge]
            state[going] = self.targets[edge]
        there = (state >= 0) & (lengths > 0) & (self.final[state] == 1)
        return [self.ids[self.begins[n] : self.begins[n + 1]].tolist() if t else None for t, n in zip(there, number)]


class WordEncoder:
    """Ids and decoded text of whole texts, with one lookup per distinct word."""

    def __init__(self, tokenizer_path: str, lexicon_path: str) -> None:
        self.merger = WordMerger(tokenizer_path)
        self.lexicon = Lexicon(lexicon_path)
        self.words = WordMemo(lambda w: self._describe(self._ids([w])[0]))
        self.parts = WordMemo(self.merger.merge)
        self.letters = str.maketrans({c: self.merger.parts(c)[0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()})
        self._special = re.compile("(" + "|".join(map(re.escape, self.merger.specials)) + ")") if self.merger.specials else None

    def _describe(self, ids: list[int]) -> tuple[int, str, str]:
        if len(ids) == 1:
            return 1, str(ids[0]), self.merger.names[ids[0]]
        return len(ids), " ".join(map(str, ids)), " ".join(map(self.merger.names.__getitem__, ids))

    def _ids(self, words: list[str]) -> list[list[int]]:
        """Ids of words: plain ones, with or without marks behind them, from the lexicon, the others part by part."""
        split = [m and m.groups() for m in map(PLAIN_WORD.fullmatch, words)]
        cores = [s[0].lower() if s else "" for s in split]
        found = self.lexicon.find([c.encode() if c.isascii() else b"" for c in cores])
        for i, (own, core, ids) in enumerate(zip(split, cores, found)):
            if own is None:
                found[i] = [x for p in self.merger.parts(words[i]) for x in self.parts[p]]
                continue
            if ids is None:
                ids = self.parts[core if core.isascii() else core.translate(self.letters)]
            found[i] = ids + self.parts[own[1]] if own[1] else ids
        return found

    def learn(self, split: list[list[str]]) -> None:
        """Look up the new words of many texts at once."""
        wanted = set().union(*split)
        new = list(wanted - self.words.keys())
        if len(new) + len(self.words) > self.words.limit:
            self.words.clear()
            new = list(wanted)
        self.words.update(zip(new, map(self._describe, self._ids(new))))

    @staticmethod
    def _split(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def encode_all(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of ids, the ids and the decoded text, both joined by single spaces."""
        split = list(map(self._split, texts))
        self.learn(split)
        return [self._special_pieces(t) if any(s in t for s in self.merger.specials) else self._joined(map(self.words.__getitem__, own))
                for t, own in zip(texts, split)]

    def _special_pieces(self, text: str) -> tuple[int, str, str]:
        return self._joined(
            self._describe([self.merger.ids[p]]) if p in self.merger.specials else self._joined(map(self.words.__getitem__, self._split(p)))
            for p in self._special.split(text)
        )

    @staticmethod
    def _joined(pieces: Iterable[tuple[int, str, str]]) -> tuple[int, str, str]:
        filled = [p for p in pieces if p[0]]
        if not filled:
            return 0, "", ""
        n, ids, names = zip(*filled)
        return sum(n), " ".join(ids), " ".join(names)


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, lexicon_path: str) -> WordEncoder:
    """The encoder of this worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_path, lexicon_path)


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> DataFrame:
    """The ``size`` most frequent words of plain letters, in lower case, with their counts ``n``."""
    words = doc_texts(docs).select(F.explode(F.split("text", "[^A-Za-z]+")).alias("word"))
    counts = words.where(F.col("word") != "").groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    return most_frequent(materialize(counts, "frequent-words"), size).orderBy(F.desc("n"), "word")


def share_lexicon(spark: SparkSession, words: Iterable[str], tokenizer_path: str) -> str:
    """Compile ``words`` and send the file to all executors; returns its name there."""
    merger = WordMerger(tokenizer_path)
    arrays = compile_lexicon((w.encode(), merger.merge(w)) for w in words)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(mkdtemp(prefix="lexicon-"), name)
    Lexicon.write(arrays, path)
    spark.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every document; a null text is empty.

    ``ids`` holds the decimal ids joined by spaces, ``decoded`` the text they stand for.
    """
    spark = docs.sparkSession
    words = [r.word for r in frequent_words(docs, lexicon_words).select("word").collect()]
    name = share_lexicon(spark, words, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path, SparkFiles.get(name))
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                texts = part.column("text").to_pylist()
                n, ids, decoded = zip(*encoder.encode_all(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return doc_texts(docs).mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids string, decoded string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the decoded texts."""
    return encode(read_table(spark, sf_dir, "documents"), vocabulary_file("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
