"""Scoring documents with a gated recurrent language model.

The network is trained in NumPy by back-propagation through short windows, and carries
its state from window to window, so a document is scored whole however long it is. The
output is factored: first a class of words of similar frequency, then the word within
its class, which costs far less than a softmax over the vocabulary.

Training starts from a few documents in one task. Then all tasks learn from their own
documents side by side, and their weights are averaged after each round, until every
training document has been read.

Words outside the network's vocabulary share one symbol. Given that symbol, a word's
probability follows from its count in the whole corpus, with one more kind of word for
those never seen; so the model is a proper distribution over the same events as the
count-based score beside it, and the two can be compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import doc_texts
from tidewater.operators.ranking import most_frequent
from tidewater.session import Scratch
from tidewater.sources import read_table

VOCABULARY = 12_000
LOOKUP_WORDS = 200_000
HIDDEN = 32
CLASSES = 100
#: The network starts from at most so many documents, for so many windows in all.
TRAIN_DOCUMENTS = 4_000
WINDOWS = 1_000
#: All training documents are then read once, in so many rounds, and so many symbols at a time.
ROUNDS = 2
BLOCK_SYMBOLS = 1 << 20
#: Weights travel to their average in pieces of so many numbers.
PIECE = 1 << 16
LANES, STEPS = 64, 20
SCORE_LANES, SCORE_STEPS = 512, 32
#: Texts are scored together until they have so many symbols.
SCORE_SYMBOLS = 1 << 21
RATE = 0.1


def words_of(text: str) -> list[bytes]:
    """Words without ASCII white space, A to Z in lower case."""
    return text.encode().lower().split()


class Network:
    """A gated recurrent network over symbols; symbol 0 ends a text, 1 stands for all other words."""

    def __init__(self, counts: np.ndarray, hidden: int = HIDDEN, classes: int = CLASSES) -> None:
        rng, n = np.random.default_rng(0), len(counts)
        # Symbols in order of frequency, cut into classes of about equal weight.
        self.place = np.empty(n, np.int64)
        self.place[np.argsort(-counts, kind="stable")] = np.arange(n)
        mass = np.sort(counts)[::-1] + 1.0
        group = ((np.cumsum(mass) - mass) / mass.sum() * classes).astype(np.int64)
        self.bounds = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [n]])
        self.group = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        group_mass = np.add.reduceat(mass, self.bounds[:-1])
        self.weights = {
            "inputs": rng.normal(0, 0.1, (n, 3 * hidden)),
            "state": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
            "classes": np.zeros((len(group_mass), hidden)), "class_bias": np.log(group_mass / mass.sum()),
            "words": np.zeros((n, hidden)), "word_bias": np.log(mass / group_mass[self.group]),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.hidden = hidden

    def forward(self, symbols: np.ndarray, fresh: np.ndarray, h: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step of ``symbols (steps, lanes)``; the state starts anew where ``fresh``."""
        w, n, out = self.weights, self.hidden, np.empty((*symbols.shape, self.hidden), np.float32)
        for t in range(len(symbols)):
            h = h * ~fresh[t][:, None]
            x, u = w["inputs"][symbols[t]], h @ w["state"]
            gates = 1.0 / (1.0 + np.exp(-(x[:, : 2 * n] + u[:, : 2 * n])))
            new = np.tanh(x[:, 2 * n :] + gates[:, n:] * u[:, 2 * n :])
            if keep is not None:
                keep.append((h, gates, new, u[:, 2 * n :]))
            h = new + gates[:, :n] * (h - new)
            out[t] = h
        return out

    def predict(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target after its state; fills ``grads`` and returns the states' own."""
        w, at = self.weights, self.place[targets]
        group = self.group[at]

        def softmax(h: np.ndarray, weight: np.ndarray, bias: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            z = h @ weight.T + bias
            z -= z.max(1, keepdims=True)
            rows = np.arange(len(own))
            picked = z[rows, own]
            np.exp(z, out=z)
            total = z.sum(1, keepdims=True)
            if grads is not None:
                z /= total
                z[rows, own] -= 1.0
            return picked - np.log(total[:, 0]), z

        score, error = softmax(states, w["classes"], w["class_bias"], group)
        back = None
        if grads is not None:
            grads["classes"], grads["class_bias"] = error.T @ states, error.sum(0)
            grads["words"], grads["word_bias"] = np.zeros_like(w["words"]), np.zeros_like(w["word_bias"])
            back = error @ w["classes"]
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.bounds)))
        for g in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.bounds) > 1)):
            rows, low, high = order[ends[g] : ends[g + 1]], self.bounds[g], self.bounds[g + 1]
            part, error = softmax(states[rows], w["words"][low:high], w["word_bias"][low:high], at[rows] - low)
            score[rows] += part
            if grads is not None:
                grads["words"][low:high], grads["word_bias"][low:high] = error.T @ states[rows], error.sum(0)
                back[rows] += error @ w["words"][low:high]
        return score, back

    def gradients(self, symbols: np.ndarray, fresh: np.ndarray, targets: np.ndarray, h: np.ndarray, there: np.ndarray | None = None) -> tuple[dict, np.ndarray]:
        """Gradients of one window by back-propagation to its start, and the state at its end.

        Only targets that are ``there`` count, all by default. Gradients of ``inputs`` are
        given for the symbols in ``rows`` alone.
        """
        w, n, kept, grads = self.weights, self.hidden, [], {}
        states = self.forward(symbols, fresh, h, kept)
        there, back = np.ones(symbols.shape, bool) if there is None else there, np.zeros_like(states)
        _, back[there] = self.predict(states[there], targets[there], grads)
        inputs, grads["state"], later = np.empty((*symbols.shape, 3 * n), np.float32), np.zeros_like(w["state"]), 0.0
        for t in range(len(symbols) - 1, -1, -1):
            before, gates, new, u = kept[t]
            z, r, d = gates[:, :n], gates[:, n:], back[t] + later
            to_new = d * (1 - z) * (1 - new * new)
            x = np.concatenate([d * (before - new) * z * (1 - z), to_new * u * r * (1 - r), to_new], 1)
            inner = np.concatenate([x[:, : 2 * n], to_new * r], 1)
            grads["state"] += before.T @ inner
            later = (d * z + inner @ w["state"].T) * ~fresh[t][:, None]
            inputs[t] = x
        rows, place = np.unique(symbols, return_inverse=True)
        grads["inputs"] = np.zeros((len(rows), 3 * n), np.float32)
        np.add.at(grads["inputs"], place.ravel(), inputs.reshape(-1, 3 * n))
        grads["rows"] = rows
        return grads, states[-1]


def lanes_of(texts: list[np.ndarray], lanes: int, rng: np.random.Generator | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts one behind the other on lanes of about equal length, the longest first or shuffled by ``rng``.

    Returns inputs, starts of texts, targets and each target's text (-1 where a lane has
    ended), all ``(steps, lanes)``. A text's first input is the end symbol.
    """
    held: list[list[int]] = [[] for _ in range(min(lanes, max(1, len(texts))))]
    filled = np.zeros(len(held), np.int64)
    for i in np.argsort([-len(t) for t in texts], kind="stable"):
        lane = int(filled.argmin())
        held[lane].append(int(i))
        filled[lane] += len(texts[i])
    shape = (int(filled.max()), len(held))
    inputs, targets, fresh, owner = np.zeros(shape, np.int32), np.zeros(shape, np.int32), np.zeros(shape, bool), np.full(shape, -1, np.int32)
    for lane, own in enumerate(held):
        if rng is not None:
            rng.shuffle(own)
        at = 0
        for i in own:
            end = at + len(texts[i])
            targets[at:end, lane], owner[at:end, lane], fresh[at, lane] = texts[i], i, True
            inputs[at + 1 : end, lane] = texts[i][:-1]
            at = end
    return inputs, fresh, targets, owner


def train(network: Network, seen: dict[str, np.ndarray], texts: list[np.ndarray], windows: int | None = None) -> None:
    """Fit a network to texts of symbols, window by window: once to their end, or for ``windows`` in all.

    ``seen`` sums up the squares of past gradients, by which each weight's steps get smaller.
    """
    # A very long text is read in parts, so that no lane is much longer than the others.
    longest = BLOCK_SYMBOLS // LANES
    texts = [t[i : i + longest] for t in texts for i in range(0, len(t), longest)]
    if not texts:
        return
    inputs, fresh, targets, owner = lanes_of(texts, LANES, np.random.default_rng(len(texts)))
    h, begins = np.zeros((inputs.shape[1], network.hidden), np.float32), range(0, len(inputs), STEPS)
    for at in islice(cycle(begins), windows or len(begins)):
        part = slice(at, at + STEPS)
        there = owner[part] >= 0
        going = np.flatnonzero(there.any(0))
        grads, h[going] = network.gradients(inputs[part, going], fresh[part, going], targets[part, going], h[going], there[:, going])
        rows = grads.pop("rows")
        for name, g in grads.items():
            own = rows if name == "inputs" else slice(None)
            g /= len(going)
            seen[name][own] += g * g
            network.weights[name][own] -= RATE * g / np.sqrt(seen[name][own])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means of equal pieces of weights, each counted by the symbols it was learned from."""
    sums: dict[tuple, np.ndarray] = {}
    totals: Counter = Counter()
    for b in batches:
        for kind, name, piece, n, data in zip(*(c.to_pylist() for c in b.columns)):
            key = kind, name, piece
            sums[key] = sums.get(key, 0.0) + np.frombuffer(data, np.float32) * float(n)
            totals[key] += n
    rows = [(*k, totals[k], (v / totals[k]).astype(np.float32).tobytes()) for k, v in sums.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "name", "piece", "n", "data"])


def fit(training: DataFrame, symbol_counts: np.ndarray, encode: Callable[[str], np.ndarray]) -> Network:
    """A network that has learned from the ``text`` of all rows, which ``encode`` turns into symbols."""
    sc, schema = training.sparkSession.sparkContext, "kind long, name string, piece long, n long, data binary"
    network = Network(symbol_counts)
    state = network.weights, {k: np.full_like(v, 1e-6) for k, v in network.weights.items()}

    def learner(shared: Broadcast, windows: int | None) -> Callable:
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, n, held, size = Network(symbol_counts), 0, [], 0
            own.weights, seen = ({k: v.copy() for k, v in part.items()} for part in shared.value)
            for b in batches:
                for text in b.column("text"):
                    held.append(encode(text.as_py()))
                    n, size = n + len(held[-1]), size + len(held[-1])
                    if size >= BLOCK_SYMBOLS and windows is None:
                        train(own, seen, held)
                        held, size = [], 0
            train(own, seen, held, windows)
            for kind, part in enumerate((own.weights, seen) if n else ()):
                for name, v in part.items():
                    pieces = [v.ravel()[i : i + PIECE].tobytes() for i in range(0, v.size, PIECE)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in ([kind] * len(pieces), [name] * len(pieces), range(len(pieces)), [n] * len(pieces), pieces)],
                        ["kind", "name", "piece", "n", "data"],
                    )

        return learn

    # Only the lowest hashes are sorted, some twice as many as wanted.
    share = min(1.0, 2 * TRAIN_DOCUMENTS / max(symbol_counts[0], 1.0))
    low = min(int((2 * share - 1) * 2.0**63), (1 << 63) - 1)
    start = training.where(F.xxhash64("doc_id") <= low).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS).select("text").coalesce(1)
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    for texts, windows in [(start, WINDOWS), *((training.where(turn == k).select("text"), None) for k in range(ROUNDS))]:
        shared = sc.broadcast(state)
        # Each task sends a whole network to the average, so there are no more of them than cores.
        learned = texts.coalesce(sc.defaultParallelism).mapInArrow(learner(shared, windows), schema)
        found = learned.repartition("kind", "name", "piece").mapInArrow(_average, schema).collect()
        for kind, name in {(r.kind, r.name) for r in found}:
            pieces = sorted((r.piece, r.data) for r in found if (r.kind, r.name) == (kind, name))
            state[kind][name] = np.frombuffer(b"".join(data for _, data in pieces), np.float32).reshape(state[kind][name].shape)
        shared.unpersist()
    return network


def score_texts(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text of symbols, the state carried from window to window."""
    # All lanes are as long as the longest text, so a very long one leaves room for few of them.
    room = 1 + sum(map(len, texts)) // max(map(len, texts))
    inputs, fresh, targets, owner = lanes_of(texts, min(SCORE_LANES, room))
    total, h = np.zeros(len(texts)), np.zeros((inputs.shape[1], network.hidden), np.float32)
    for at in range(0, len(inputs), SCORE_STEPS):
        part = slice(at, at + SCORE_STEPS)
        going = np.flatnonzero((owner[part] >= 0).any(0))
        states = network.forward(inputs[part, going], fresh[part, going], h[going])
        h[going] = states[-1]
        own = owner[part, going].ravel()
        there = own >= 0
        scores, _ = network.predict(states.reshape(-1, network.hidden)[there], targets[part, going].ravel()[there])
        total += np.bincount(own[there], scores, len(texts))
    return total / np.log(10.0)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all documents, summed up per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for b in batches:
            for text in b.column("text"):
                held.update(words_of(text.as_py()))
                if len(held) > 1_000_000:
                    yield out()
                    held.clear()
        yield out()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text under the recurrent model and under smoothed word counts.

    Both learn from the documents whose id has a CRC-32 with a remainder other than 2
    when divided by 7; the others are ``held_out``. Returns ``(doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score)``; scores are log10
    probabilities, and a text ends with a token of its own. A null text is empty; a null
    id counts as held out.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(True))
    texts = doc_texts(docs).withColumn("held_out", held_out)
    training = texts.where(~F.col("held_out"))
    counts = scratch.keep(_word_counts(training))
    n_words, n_kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = training.count()
    n_tokens, n_kinds_all = n_words + n_texts, n_kinds + (n_texts > 0)
    frequent = [(bytes(r.word), r.n) for r in most_frequent(counts, LOOKUP_WORDS).orderBy(F.desc("n"), "word").collect()]
    known = frequent[:VOCABULARY]
    other_words = n_words - sum(n for _, n in known)
    other_kinds = n_kinds - len(known)
    symbol_counts = np.array([n_texts, other_words + 1, *(n for _, n in known)], np.float64)
    symbols = {w: i for i, (w, _) in enumerate(known, 2)}

    def symbols_of(words: list[bytes], table: dict[bytes, int]) -> np.ndarray:
        return np.array([*map(table.get, words, [1] * len(words)), 0], np.int32)

    network = fit(training, symbol_counts, lambda text: symbols_of(words_of(text), symbols))
    shared = spark.sparkContext.broadcast((network, symbols, {w: np.log10(n + 1.0) for w, n in frequent}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, table, logs = shared.value
        for b in batches:
            read, found, size = [], [], 0
            for row, text in enumerate(b.column("text"), 1):
                words = words_of(text.as_py())
                own, known_logs = symbols_of(words, table), list(map(logs.get, words))
                rest = [w for w, v in zip(words, known_logs) if v is None] if None in known_logs else []
                unnamed = np.flatnonzero(own == 1).tolist()
                found.append((len(own), len(unnamed), sum(filter(None, known_logs)), sum(known_logs[i] or 0.0 for i in unnamed), rest))
                read.append(own)
                size += len(own)
                if size >= SCORE_SYMBOLS or row == b.num_rows:
                    n_tokens, n_other, sums, others, rests = zip(*found)
                    ids, held = (b.column(name).slice(row - len(read), len(read)) for name in ("doc_id", "held_out"))
                    yield pa.RecordBatch.from_arrays(
                        [ids, held, pa.array(n_tokens, pa.int64()), pa.array(n_other, pa.int64()), pa.array(sums, pa.float64()),
                         pa.array(others, pa.float64()), pa.array(score_texts(net, read)), pa.array(rests, pa.list_(pa.binary()))],
                        ["doc_id", "held_out", "n_tokens", "n_other", "logs", "other_logs", "network", "rest"],
                    )
                    read, found, size = [], [], 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = scratch.keep(texts.mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_other long, logs double, other_logs double, network double, rest array<binary>"
    ).withColumn("row", F.monotonically_increasing_id()))
    # The rarest words meet their counts in a join; their number grows with the corpus.
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    all_rows = scored.join(rare, "row", "left").fillna(0, ["n_rare", "rare_logs"])
    end_log = float(np.log10(n_texts + 1.0))
    return all_rows.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.size("rest") + F.col("n_rare") - (0 if n_texts else 1)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") + end_log - F.col("n_tokens") * float(np.log10(n_tokens + n_kinds_all + 1.0))).alias("base_score"),
        (F.col("network") + F.col("other_logs") + F.col("rare_logs")
         - F.col("n_other") * float(np.log10(other_words + other_kinds + 1.0))).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, sf_dir, "documents"))
