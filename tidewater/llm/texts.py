"""The document columns that the operators read, and caches for work per distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def doc_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of every document; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``.

    Tokenizer files are installed at the same path on every node.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMemo(dict):
    """Results of ``compute`` per distinct word, at most ``limit`` of them.

    When full it starts anew: frequent words come back at once, and the memory of a
    worker stays bounded however many distinct words a corpus has.
    """

    def __init__(self, compute: Callable, limit: int = 400_000) -> None:
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value
