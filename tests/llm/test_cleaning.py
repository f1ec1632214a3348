"""Quality rules, personal data, duplicates, repeated passages and the pipeline, on small made-up texts."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from tidewater.llm import near_duplicates, personal_data, quality, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs(spark, texts, ids=None):
    rows = [(i, t, "en", "s", 0, "own") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")


def prose(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def test_text_statistics(spark):
    texts = ["", None, "a b", "l\nl\n \n l\nl", "# a*b $", "a b c d e f g h i " * 3, "1 " * 20_000, "\x1c \x85"]
    for r in quality.text_statistics(docs(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines, places = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_are_learned_and_clean_documents_stay(spark):
    good = [" ".join(prose(i, 60)) for i in range(60)]
    bad = [" ".join(w + "###" for w in prose(100 + i, 60)) for i in range(60)]
    table = docs(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(table, labels).collect()}
    assert kept == {i: i < 60 for i in range(120)}
    out = quality.keep_good(table, labels)
    assert out.columns == table.columns and {r.doc_id for r in out.collect()} == set(range(60))
    assert quality.judge(table, labels.limit(0)).where("kept").count() == 120


# Made-up addresses and numbers, with the spans that are in them.
PERSONAL = {
    "x@y.zz@q.ww": "email:0:6", "a@b.c_d@e.f": "email:0:5,email:5:11", "300.1.2.3.4 1.2.3.4.5.6.7.8": "ip:12:19,ip:20:27",
    "4111 1111 1111 1111": "card:0:19", "4111 1111 1111 1112": "", "é😀 +1 (048) 555-4142.": "phone:3:20",
    "to GB82WEST12345698765432.": "iban:3:25", "to GB83WEST12345698765432.": "", "DE89 3704 0044 0532 0130 00": "iban:0:27",
    "555-123-4567": "", "call 555-123-4567": "local_phone:5:17", "1" * 30_000: "", "a." * 10_000: "", None: "",
}


def test_personal_data(spark):
    texts = list(PERSONAL)
    table = docs(spark, texts)
    found = {texts[r.doc_id]: r.spans for r in personal_data.describe_personal_data(table).collect()}
    assert found == PERSONAL
    masked = personal_data.mask_personal_data(table)
    assert masked.columns == table.columns
    for r in masked.collect():
        spans = PERSONAL[texts[r.doc_id]]
        assert (r.text or "").count("[") == (len(spans.split(",")) if spans else 0)
        assert spans or r.text == texts[r.doc_id]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


PLAIN_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_equals_a_plain_search_of_real_texts(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in table.select("doc_id", "text").collect()}
    n_found = 0
    for r in personal_data.describe_personal_data(table).collect():
        found = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in PLAIN_PATTERNS.items()
                 for m in re.finditer(pattern, texts[r.doc_id]) if valid(m[0])]
        n_found += len(found)
        assert r.base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert set(found) <= set(r.spans.split(","))
    assert n_found > 20


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one = rng.uniform(0.2, 3, 300)
    two = one * rng.uniform(0.7, 1.3, 300)
    a, b = near_duplicates.dart_signatures(np.tile(elements, 2), np.concatenate([one, two]), np.array([0, 300, 600]), 3000)
    assert abs((a == b).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.04


def test_near_duplicates(spark):
    base = prose(1, 300)
    copies = [" ".join(base[: 20 * k] + [f"new{k}"] + base[20 * k + 1 :]) for k in range(12)]
    texts = [*copies, copies[3], " ".join(prose(2, 300)), " ".join(base[:60] + prose(3, 240)), "", None, "one", "one"]
    table = docs(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table.union(table.limit(2))).collect()}
    assert classes == {**dict.fromkeys(range(13), 0), 13: 13, 14: 14, 15: 15, 16: 15, 17: 17, 18: 17}
    left = near_duplicates.drop_near_duplicates(table)
    assert left.columns == table.columns and sorted(r.doc_id for r in left.collect()) == [0, 13, 14, 15, 17]
    assert near_duplicates.near_duplicate_classes(table.limit(0)).count() == 0


def test_near_duplicate_classes_equal_those_of_all_pairs(spark):
    """Families of edited copies, some of them edits of edits, against a comparison of every pair."""
    rng = np.random.default_rng(8)
    texts = []
    for family in range(12):
        texts.append(prose(family, int(rng.integers(60, 200))))
        for _ in range(14):
            words = list(texts[rng.integers(15 * family, len(texts))])
            for at in rng.integers(0, len(words), rng.integers(0, 5)):
                words[at] = f"edit{rng.integers(10**6)}"
            texts.append(words)
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for j, two in enumerate(runs):
        for i, one in enumerate(runs[:j]):
            if len(one & two) >= 0.8 * len(one | two) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs(spark, [" ".join(t) for t in texts])).collect()}
    assert found == dict(enumerate(label)) and 12 < len(set(label)) < 150


def edited(base, seed, n):
    words = list(base)
    for at in np.random.default_rng(seed).choice(len(base), n, replace=False):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


def test_texts_just_short_of_each_other_are_not_all_paired(spark, monkeypatch):
    compared, own = [], near_duplicates._similar

    def spy(pairs, *args):
        compared.append(pairs.count())
        return own(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_similar", spy)
    base = prose(70, 300)
    table = docs(spark, [edited(base, i, 8) for i in range(250)])
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table).collect()} == {i: i for i in range(250)}
    assert sum(compared) < 250


def test_large_buckets_compared_in_parts_give_the_same_classes(spark, monkeypatch):
    base = prose(71, 300)
    table = docs(spark, [edited(base, i, 3 + i % 3) for i in range(120)])
    whole = {tuple(r) for r in near_duplicates.near_duplicate_classes(table).collect()}
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 10)
    assert {tuple(r) for r in near_duplicates.near_duplicate_classes(table).collect()} == whole
    assert 1 < len({c for _, c in whole}) < 120


def test_an_id_with_several_texts(spark):
    one, two = prose(72, 100), prose(73, 100)
    table = docs(spark, [" ".join(one), " ".join(two), edited(one, 1, 1), edited(two, 2, 1)], [5, 5, 6, 7])
    assert {tuple(r) for r in near_duplicates.near_duplicate_classes(table).collect()} == {(5, 5), (6, 5), (7, 5)}


def test_repeated_passages(spark):
    passage = prose(900, 70)
    texts = [" ".join(prose(i, 80 + i) + passage + prose(50 + i, 90)) for i in range(12)] + [" ".join(prose(99, 200)), " ".join(passage[:45]), "", None]
    table = docs(spark, texts)
    rows = repeated_passages.repeated_passages(table).collect()
    assert {(r.doc_id, r.first, r.end, r.kept) for r in rows} == {(i, 80 + i, 150 + i, i == 0) for i in range(12)}
    cut = {r.doc_id: r.text for r in repeated_passages.cut_repeats(table).collect()}
    assert cut == {i: t if i in (0, 12, 13, 14, 15) else " ".join(prose(i, 80 + i) + prose(50 + i, 90)) for i, t in enumerate(texts)}
    assert repeated_passages.repeated_passages(table.limit(0)).count() == 0


def test_a_passage_in_very_many_documents_has_one_owner(spark):
    passage = " ".join(prose(7, 60))
    table = docs(spark, [" ".join(prose(1000 + i, 5)) + " " + passage for i in range(600)])
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")  # the sorted copies then lie in several partitions
    try:
        rows = repeated_passages.repeated_passages(table).collect()
    finally:
        spark.conf.set(merge, before)
    # By chance documents 58 and 443 have the same word before the passage too; 58 is its first place.
    assert prose(1058, 5)[4] == prose(1443, 5)[4]
    expected = {(i, 5, 65, i == 0) for i in range(600) if i != 443} | {(58, 4, 5, True), (443, 4, 65, False)}
    assert {(r.doc_id, r.first, r.end, r.kept) for r in rows} == expected


def test_every_cut_word_stays_in_an_earlier_place(spark):
    before, passage = prose(1, 100), prose(2, 60)
    texts = [passage, before + passage, before + passage, ["ha"] * 200]
    table = docs(spark, [" ".join(t) for t in texts])
    rows = {(r.doc_id, r.first, r.end, r.kept) for r in repeated_passages.repeated_passages(table).collect()}
    assert rows == {(0, 0, 60, True), (1, 0, 100, True), (1, 100, 160, False), (2, 0, 160, False), (3, 0, 50, True), (3, 50, 200, False)}
    cut = {r.doc_id: r.text.split() for r in repeated_passages.cut_repeats(table).collect()}
    assert cut == {0: passage, 1: before, 2: [], 3: ["ha"] * 50}


def test_passages_that_end_in_a_frequent_phrase_are_found(spark):
    phrase, n = prose(5, 20), 120
    pairs = [prose(3000 + i, 30) + prose(2000 + i % n, 35) + phrase + prose(4000 + i, 30) for i in range(2 * n)]
    others = [prose(5000 + i, 60) + phrase + prose(6000 + i, 30) for i in range(300)]
    rows = repeated_passages.repeated_passages(docs(spark, [" ".join(t) for t in pairs + others])).collect()
    assert {(r.doc_id, r.first, r.end, r.kept) for r in rows} == {(i, 30, 85, i < n) for i in range(2 * n)}


def test_repeated_words_equal_those_of_a_plain_search(spark):
    """Texts of few words, cut and joined at random, against a search through all passages of 12 words."""
    rng = np.random.default_rng(4)
    pieces = [[f"v{x}" for x in rng.integers(0, 3 + 4 * i, rng.integers(3, 40))] for i in range(25)]
    texts = [sum((pieces[k] for k in rng.integers(0, 25, rng.integers(0, 9))), []) for _ in range(150)]
    size, first, count = 12, {}, Counter()
    for d, words in enumerate(texts):
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), (d, at))
            count[tuple(words[at : at + size])] += 1
    kept, extra = set(), set()
    for d, words in enumerate(texts):
        for at in range(len(words) - size + 1):
            passage = tuple(words[at : at + size])
            owner, place = first[passage]
            if count[passage] > 1:
                (kept if owner == d and at - place < size else extra).update((d, k) for k in range(at, at + size))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        for rows in (before, "7"):  # small batches part the copies of most passages
            spark.conf.set(batch, rows)
            found = repeated_passages.repeated_passages(docs(spark, [" ".join(t) for t in texts]), size, 3).collect()
            assert {(r.doc_id, k) for r in found if not r.kept for k in range(r.first, r.end)} == extra
            assert {(r.doc_id, k) for r in found if r.kept for k in range(r.first, r.end)} == kept - extra
    finally:
        spark.conf.set(batch, before)


def test_pipeline_stages(spark, sf001):
    tables = spark.read.parquet(f"{sf001}/documents.parquet").limit(200)
    current, counts = tables, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, sf001).cache()
        assert current.columns == tables.columns
        counts.append(current.count())
    assert 200 >= counts[0] >= counts[1] == counts[2] == counts[3] > 100
    packed = Counter(r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, current, sf001).collect())
    assert set(packed) == {r.doc_id for r in current.select("doc_id").collect()}
