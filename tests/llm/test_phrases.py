"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

from tidewater.llm import phrases

DOC = "doc_id long, text string, lang string, w1 string, count long"


def plain(rows, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= 30}
    absorbed = {
        (lang, p[i:j]) for (lang, p), a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) and 100 * a >= 80 * counts[lang, p[i:j]]
    }
    found = []
    for (lang, p), a in candidates.items():
        if (lang, p) not in absorbed:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]], k) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            found.append((lang, -score, -a, " ".join(p).encode(), left, right))
    rank, want = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            want.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return want


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "été", "a", "\x1c", "hot", "dog", "b", "c"]
    runs = [["new", "york", "city"], ["as", "well", "as", "the"], ["in", "front", "of"], ["x", "x", "x", "x", "x"]]
    text = [w for _ in range(n) for w in (rng.choice(runs) if rng.random() < 0.4 else rng.choices(words, range(1, 13)))]
    return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " . "]) for w in text)


def mined(spark, rows, top):
    docs = spark.createDataFrame([(i, t, lang, "own", 0) for i, (t, lang) in enumerate(rows)], DOC)
    return sorted(tuple(r) for r in phrases.mine_phrases(docs, top).collect())


def test_equals_plain_mining(spark):
    rows = [(made_up(i, 150), ["en", "de", None, ""][i % 4]) for i in range(60)]
    rows += [(None, "en"), ("", None), ("one copied line of text that is long", "en")] * 40
    for top in (5, 2000):
        want = plain(rows, top)
        assert len(want) > 15 and mined(spark, rows, top) == want


def test_cut_off_is_lowered_until_enough_survive(spark):
    # The best pairs all lie inside longer phrases, so the first wave leaves too few.
    rows = [(f"p{i} q{i} r{i} s{i}. " * 40, "en") for i in range(12)] + [("u v. " * 40 + "u. v. " * 10, "en"), ("w z. " * 40 + "w. z. " * 20, "en")]
    assert mined(spark, rows, 13) == plain(rows, 13)


def test_nothing_frequent(spark):
    assert mined(spark, [("a b c", "en")], 10) == []
    assert mined(spark, [(None, None)], 10) == []


def test_scores_are_exact_beyond_64_bits(spark):
    big = 4_000_000_000_000_000_001
    (row,) = spark.createDataFrame([(big, big, big + 2)], "a long, l long, r long").select(
        phrases.quotient(*map(phrases.F.col, "alr")).alias("score")).collect()
    assert row.score == 2_000_000 * big // (2 * big + 2)
