"""Alignment of two tokenizers against a plain walk over every pair of tokens."""

import hashlib
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm.texts import vocabulary_file
from tidewater.llm.token_alignment import align_tokenizers

PATHS = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
DOC = "doc_id long, text string, digest string, copies string"


def spans(lengths):
    ends = [sum(lengths[: i + 1]) for i in range(len(lengths))]
    return [(e - n, e) for e, n in zip(ends, lengths)]


def plain(texts):
    a = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    found, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            found.append(([], [], [], ""))
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        at_a = spans([len(a.id_to_token(i)) for i in ids_a])
        at_b = spans([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b])
        assert at_a[-1] == at_b[-1] or at_a[-1][1] == at_b[-1][1] == len(text.encode()) + 1
        links = [(x, y) for x, (s, e) in zip(ids_a, at_a) for y, (t, f) in zip(ids_b, at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [
            "|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= high) for ids, at in ((ids_a, at_a), (ids_b, at_b)))
            for low, high in zip([0, *cuts], cuts)
        ]
        counts.update(links)
        found.append((ids_a, ids_b, links, ";".join(groups)))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (len(x), len(y), len(g.split(";")) if g else 0, len(links), sum(counts[p] == best[p[1]] for p in links),
         sum(counts[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for x, y, links, g in found
    ]


def test_equals_plain_alignment(spark):
    texts = [
        "The quick brown fox jumps over the lazy dog.", "Unbelievably reorganised tokenisation, isn't it?", None, "", " ", "  two  spaces ",
        "</s> and <|endoftext|> are plain here", "日本語のテキスト and 😀😀", "a▁b", "tab\tand\nlines\r\n\n", "x" * 300, "\x00\x7f\x85é",
        "aaaa " * 50, "été déjà-vu ﬁn", "The quick brown fox jumps over the lazy dog.", *["copied text of many"] * 40,
    ]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)] + [(None, "x", "", ""), (3, "x", "", "")], DOC)
    rows = sorted(align_tokenizers(docs, *PATHS).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.n_a))
    want = plain([*texts[:4], "x", *texts[4:], "x"])
    assert [tuple(r)[1:] for r in rows] == want


def test_long_runs_and_empty_table(spark):
    docs = spark.createDataFrame([(i, c * 400_000, "", "") for i, c in enumerate([" ", "~!", "語", "ab "])], DOC)
    rows = {r.doc_id: r for r in align_tokenizers(docs, *PATHS).collect()}
    assert len(rows) == 4 and all(r.n_groups > 0 and r.n_links >= max(r.n_a, r.n_b) for r in rows.values())
    assert align_tokenizers(docs.limit(0), *PATHS).count() == 0
