"""Exact token counts at every prefix of a text, by dynamic programming over its characters.

A byte-pair encoding is the only sequence of vocabulary pieces in which every two
neighbours would stay apart if they were encoded alone. So the last token of a prefix
is the one piece ending there that may follow the last token of the shorter prefix
before it, and its count is that prefix's count plus one. One pass over a text gives
the token count of all its prefixes, which answers truncation and budget questions
without encoding again.

Pieces never cross from a word into the next, so the table of a text is assembled from
those of its words, and each distinct word is worked out once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import WordMemo, doc_texts, vocabulary_file
from tidewater.sources import read_table

SPACE = "\u2581"
TOKEN_LIMIT = 4096


class PrefixCounter:
    """Token counts of text prefixes under a SentencePiece byte-pair model.

    The model must write spaces as they are (no normalisation), put one space before a
    text, and fall back to bytes for characters outside its vocabulary.
    """

    def __init__(self, model_path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        #: Every beginning of a piece, and whether it is a whole piece or single character itself.
        self.begins = {p[:i]: i == 1 for p in self.scores for i in range(1, len(p))} | dict.fromkeys(self.scores, True)
        if any("\n" in p for p in self.scores):
            raise ValueError("line breaks must not be part of pieces")
        self._apart: dict[tuple[str | None, str], bool] = {}
        #: Neighbouring characters that a piece can hold; between any others a token always ends.
        self.touching = {p[i : i + 2] for p in self.scores for i in range(len(p) - 1)}
        self._words = WordMemo(self._count_word)
        self._alone = WordMemo(lambda word: self.word_table(word)[1][-1])

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: str | None, right: str) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        if len(self._apart) >= 1_000_000:
            self._apart.clear()
        parts = [left, right] if left else [right]
        fits = self._apart[left, right] = self.merge("".join(parts)) == parts
        return fits

    def word_table(self, word: str) -> tuple[list[int], list[bool]]:
        """Token counts of all prefixes of a word with the space before it, the lone space first.

        Also tells for each prefix whether that space is a token of its own. A word that
        starts with a line break has no such space; its table starts at 0.
        """
        text = word if word[:1] == "\n" else SPACE + word
        size, begins, apart = len(text), self.begins, self._apart
        last: list = [None] * (size + 1)
        counts = [0] * (size + 1)
        alone = [False] * (size + 1)
        for start in range(size):
            before, tokens = last[start], counts[start] + 1
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                whole = begins.get(piece)
                if whole is None:
                    if end == start + 1:
                        last[end], counts[end] = piece, tokens - 1 + len(piece.encode())
                        alone[end] = alone[start]
                    break
                if whole and last[end] is None:
                    fits = apart.get((before, piece))
                    if fits if fits is not None else self.stay_apart(before, piece):
                        last[end], counts[end] = piece, tokens
                        alone[end] = alone[start] if start else piece == SPACE
        skip = word[:1] != "\n"
        return counts[skip:], alone[skip:]

    def _count_word(self, word: str) -> int:
        # Trailing characters that no piece holds together with the one before are tokens of their own.
        end, alone = len(word), 0
        while end > 1 and word[end - 2 : end] not in self.touching and (end > 2 or word[0] != "\n"):
            end -= 1
            alone += 1 if word[end] in self.scores else len(word[end].encode())
        return alone + (self._words[word[:end]] if alone else self.word_table(word)[0][-1])

    def space_run(self, n: int) -> int:
        """Tokens of ``n`` spaces that no word follows: merged from the left as far as pieces reach."""
        scores, tokens, piece = self.scores, 0, min(n, 1)
        rest = n - piece
        while rest:
            step = 1
            while SPACE * (piece + step) not in scores and step < rest and SPACE * (step + 1) in scores:
                step += 1
            rest -= step
            if SPACE * (piece + step) in scores:
                piece += step
            else:
                tokens, piece = tokens + 1, step
        return tokens + (piece > 0)

    def _units(self, text: str) -> list[str]:
        """The words of a text, split at its spaces and before its line breaks."""
        return text.replace(SPACE, " ").replace("\n", " \n").split(" ")

    def _after_spaces(self, run: int, tokens: int, alone: bool) -> int:
        """Tokens of ``run`` spaces and (a prefix of) a word, for which its own table says ``tokens`` and ``alone``."""
        if run == 1:
            return tokens
        return self.space_run(run) + tokens - 1 if alone else self.space_run(run - 1) + tokens

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        if not text:
            return 0
        words = self._units(text)
        if "" not in words:
            return sum(map(self._words.__getitem__, words))
        total, run = 0, 0
        for word in words:
            run += 1
            if word:
                total += self._words[word] if run == 1 else self._after_spaces(run, self._words[word], self._alone[word])
                run = 0
        return total + self.space_run(run)

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of every prefix ``text[:i]``, from the empty one to the whole text."""
        counts, done, run = [0], 0, 0
        for i, word in enumerate(self._units(text)):
            run += 1
            if i and word[:1] != "\n":
                counts.append(done + self.space_run(run))
            tokens, alone = self.word_table(word)
            counts += [done + self._after_spaces(run, t, a) for t, a in zip(tokens[1:], alone[1:])]
            if word:
                done, run = counts[-1], 0
        return counts

    def cut(self, text: str, budget: int) -> str:
        """The longest prefix of ``text`` that has at most ``budget`` tokens."""
        counts = self.prefix_counts(text)
        return text[: max((i for i, n in enumerate(counts) if n <= budget), default=0)]


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every document; a null text is empty.

    Texts are counted whole, where Spark has placed them: nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model_path)
        for b in batches:
            counts = pa.array([counter.count(t) for t in b.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = doc_texts(docs).select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def cut_to_budget(docs: DataFrame, model_path: str, budget: int) -> DataFrame:
    """``(doc_id, text)`` with each text cut to its longest prefix of at most ``budget`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model_path)
        for b in batches:
            texts = pa.array([counter.cut(t, budget) for t in b.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), texts], ["doc_id", "text"])

    texts = doc_texts(docs)
    return texts.mapInArrow(run, texts.schema)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k piece vocabulary, and which exceed the limit."""
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))
