"""Token counts, encodings and packing against the tokenizer libraries themselves."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import packing, token_counts, word_encoding
from tidewater.llm.texts import vocabulary_file

# Made-up texts: odd spaces, scripts, special strings and very long runs.
ODD = ["", None, " ", "a  b", "Hello World's end.\n\nNew", "x" * 3000, "  two <|endoftext|> x", "<|startoftext|>", "é ñ 日本 😀 ▁a",
       "İstanbul ΣΑΣ ß Ⅷ ² ½", "a\x1cb\x85c\xa0d \t \n", "don't I'M 'tis ''s", " word" * 1500, "a b", "a b"]


def odd_docs(spark):
    rows = [(i, t, "own", "own", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece string, ids string, n_tokens int")


def test_every_prefix_has_the_library_s_count():
    path = vocabulary_file("piece_bpe_32k.model")
    library, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.PrefixCounter(path)
    rng, parts = random.Random(1), ["a", "the", "ing", " ", "   ", "\n", "12", "é", "日", "😀", "<s>", "<0x0A>", "##", "▁"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        want = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text) == want
        assert counter.count(text) == want[-1]
        cut = counter.cut(text, 4)
        assert len(library.encode(cut)) <= 4 and all(n > 4 for n in want[len(cut) + 1 :])


def test_counts_of_documents(spark):
    path = vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(odd_docs(spark), path, limit=1000).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1000)
    assert token_counts.count_tokens(odd_docs(spark).limit(0), path).count() == 0


def test_long_runs_without_spaces(spark):
    path = vocabulary_file("piece_bpe_32k.model")
    library, runs = sentencepiece.SentencePieceProcessor(model_file=path), ["日本語の文章です。", "😀", "~!", "ab", "a)"]
    texts = [before + run * (100_000 // len(run)) for run in runs for before in ("", "  ", "\n", "x  ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counted == {i: len(library.encode(t)) for i, t in enumerate(texts)}
    counter, text = token_counts.PrefixCounter(path), "x  " + "日本~!" * 2000
    counts = counter.prefix_counts(text)
    assert [counts[i] for i in range(0, len(text) + 1, 997)] == [len(library.encode(text[:i])) for i in range(0, len(text) + 1, 997)]


def test_word_encoding_is_the_library_s(spark):
    path = vocabulary_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = word_encoding.encode(odd_docs(spark), path, lexicon_words=3).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids)))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert word_encoding.encode(odd_docs(spark).limit(0), path).count() == 0


def test_words_with_marks_are_looked_up_without_the_tokenizer_s_splitter(tmp_path, monkeypatch):
    path = vocabulary_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    word_encoding.Lexicon.write(word_encoding.compile_lexicon([(b"the", library.encode("the").ids)]), tmp_path / "lexicon")
    encoder, split = word_encoding.WordEncoder(path, tmp_path / "lexicon"), []
    monkeypatch.setattr(encoder.merger, "parts", lambda w, own=encoder.merger.parts: split.append(w) or own(w))
    texts = ["The the, THE... Über, été! Straße### ÀÉÿ?) a\"", "don't x-y İx é1 ×a ªb"]
    for text, (n, ids, _) in zip(texts, encoder.encode_all(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(want), " ".join(map(str, want)))
    assert sorted(split) == sorted(texts[1].split())


def test_lexicon_finds_its_words_and_shares_endings(tmp_path):
    words = [b"walking", b"talking", b"walk", b"walks", b"talks", b"x"]
    arrays = word_encoding.compile_lexicon((w, [i, i + 1]) for i, w in enumerate(words))
    word_encoding.Lexicon.write(arrays, tmp_path / "lexicon")
    lexicon = word_encoding.Lexicon(tmp_path / "lexicon")
    assert lexicon.find([*words, b"wal", b"", b"walkings"]) == [[i, i + 1] for i in range(len(words))] + [None] * 3
    assert arrays["head"][2] < len({w[:i] for w in words for i in range(len(w) + 1)})


def test_packing_places_every_token_once(spark):
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    library, by_doc, by_sequence = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json")), defaultdict(list), defaultdict(list)
    rows = packing.pack(odd_docs(spark), path).collect()
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(range(len(ODD)))
    for doc, pieces in by_doc.items():
        ids, at = [*library.encode(ODD[doc] or "", add_special_tokens=False).ids, 2], 0
        for i, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at) and (i == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for held in by_sequence.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack(odd_docs(spark).limit(0), path).count() == 0


def test_plan_is_close_to_the_bound():
    lengths = np.minimum(1024, np.random.default_rng(0).lognormal(6, 1, 20_000).astype(int) + 1)
    histogram = np.bincount(lengths, minlength=1025)
    plan, used = packing.plan(histogram), np.zeros(1025, int)
    for held, n in plan:
        assert sum(held) <= 1024
        np.add.at(used, list(held), n)
    assert (used == histogram).all()
    assert sum(n for _, n in plan) <= 1.005 * lengths.sum() / 1024 + 1


def test_tokenizer_folder_is_a_parameter():
    assert vocabulary_file("a.json", "/some") == os.path.join("/some", "a.json")
