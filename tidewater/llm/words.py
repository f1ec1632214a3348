"""Words of many texts as 64-bit hashes, worked out on whole byte arrays at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLOCK_BYTES = 1 << 21
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words without ASCII white space, and where they are.

    Returns the hashes, each text's first word number (with the total at the end), and
    the byte places in its own text where each word starts and ends. Equal words have
    equal hashes in any text and on any machine.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    blank = _BLANK[joined]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(joined) and not blank[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    powers = np.full(len(joined), BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * powers)])
    powers = np.full(len(joined), INVERSE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    hashes = mix((sums[ends] - sums[starts]) * powers[starts])
    firsts = np.searchsorted(starts, begins)
    own = np.repeat(begins[:-1], np.diff(firsts))
    return hashes, firsts, starts - own, ends - own


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of record batches with their texts as bytes, about ``size`` bytes or one text each."""
    for b in batches:
        texts = b.column(column).cast(pa.binary()).to_pylist()
        begin, held = 0, 0
        for i, t in enumerate(texts):
            if held and held + len(t) > size:
                yield b.slice(begin, i - begin), texts[begin:i]
                begin, held = i, 0
            held += len(t) + 1
        if held:
            yield b.slice(begin), texts[begin:]


def runs(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` words in a row, and each text's first one; a shorter text is one run of all its words."""
    lengths = np.diff(firsts)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    place = np.arange(len(hashes)) - np.repeat(firsts[:-1], lengths)
    left = np.repeat(lengths, lengths) - place
    total = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        part = np.where(left > k, padded[k : k + len(hashes)], np.uint64(k + 1))
        total = total * BASE + part
    keep = (left >= n) | (place == 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(np.add.reduceat(np.append(keep, False), np.minimum(firsts[:-1], len(keep))) * (lengths > 0))]) if len(lengths) else np.zeros(1, int)
