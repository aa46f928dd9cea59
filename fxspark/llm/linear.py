"""Sparse logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

A text becomes a sparse vector of ``2**BITS`` slots.  Two streams of words feed it:

* plain words: lower case, ASCII punctuation dropped; every distinct word and pair of neighbours counts once;
* word shapes: each word reduced to the character classes of its two ends, with a mark when it repeats the word
  before; n-grams of one to three shapes count by their share of the text.

The first stream carries vocabulary, the second layout (capitals, symbols, tables, repeated words).
A null or empty text has no n-grams, so its score is that of the intercept alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np

BITS = 19
_MASK = np.uint64((1 << BITS) - 1)
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_PLAIN = bytes.maketrans(_PUNCTUATION + bytes(range(65, 91)), b" " * len(_PUNCTUATION) + bytes(range(97, 123)))


def _shape_class(c: int) -> int:
    if 65 <= c <= 90:
        return ord("A")
    if 48 <= c <= 57:
        return ord("0")
    return ord("a") if 97 <= c <= 122 or c >= 128 else c


_SHAPES = bytes(map(_shape_class, range(256)))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def _ngrams(h: np.ndarray, n: int, salt: int) -> np.ndarray:
    """Slots of the n-grams of a sequence of word hashes."""
    if len(h) < n:
        return np.empty(0, dtype=np.int64)
    size = len(h) - n + 1
    mixed = np.full(size, salt * 0x27D4EB2F + 1, dtype=np.uint64)
    for k in range(n):
        mixed = (mixed ^ h[k : k + size]) * _PRIMES[k]
        mixed ^= mixed >> np.uint64(29)
    return ((mixed >> np.uint64(7)) & _MASK).astype(np.int64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of the whole text and their values."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    plain = _hashes(raw.translate(_PLAIN).split())
    present = np.unique(np.concatenate([_ngrams(plain, 1, 1), _ngrams(plain, 2, 2)]))
    words = raw.split()
    shapes = _hashes([s[:2] + s[-2:] for s in raw.translate(_SHAPES).split()])
    if len(words) > 1:
        whole = _hashes(words)
        shapes[1:] += (whole[1:] == whole[:-1]).astype(np.uint64)
    layout, counts = np.unique(np.concatenate([_ngrams(shapes, n, 2 + n) for n in (1, 2, 3)]), return_counts=True)
    slots = np.concatenate([present, layout])
    values = np.concatenate([np.ones(len(present)), 4.0 * counts / max(1, len(words))])
    return slots, values


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class Model:
    """Weights by slot, one weight for each extra input, and the intercept."""

    weights: np.ndarray
    extra: np.ndarray
    intercept: float

    def score(self, row: tuple[np.ndarray, np.ndarray], extra: Sequence[float] = ()) -> float:
        """Probability of label 1: a sparse dot product through the logistic function."""
        slots, values = row
        total = self.intercept + float(self.weights[slots] @ values)
        return float(sigmoid(total + sum(w * x for w, x in zip(self.extra, extra, strict=True))))


def fit(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    extras: Sequence[Sequence[float]] | None = None,
    *,
    epochs: int = 3,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 1.0,
    l2: float = 1.0,
    seed: int = 1,
) -> Model:
    """Follow-the-regularised-leader (proximal) updates, one row at a time.

    ``l1`` keeps slots that only few rows use at exactly 0.  Without rows every score is one half.
    """
    width = len(extras[0]) if extras is not None and len(extras) else 0
    size = (1 << BITS) + width + 1
    z, n = np.zeros(size), np.zeros(size)
    tail = np.arange(1 << BITS, size)

    def weights(slots: np.ndarray) -> np.ndarray:
        zs = z[slots]
        shrink = np.where(slots < (1 << BITS), l1, 0.0)
        active = np.sign(zs) * np.maximum(np.abs(zs) - shrink, 0.0)
        return -active / ((beta + np.sqrt(n[slots])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            slots = np.concatenate([slots, tail])
            values = np.concatenate([values, extras[i] if width else [], [1.0]])
            w = weights(slots)
            gradient = (sigmoid(w @ values) - labels[i]) * values
            squared = gradient * gradient
            before = n[slots]
            step = (np.sqrt(before + squared) - np.sqrt(before)) / alpha
            np.add.at(z, slots, gradient - step * w)
            np.add.at(n, slots, squared)
    final = weights(np.arange(size))
    return Model(final[: 1 << BITS].astype(np.float32), final[1 << BITS : -1], float(final[-1]))


def featurise(texts: Iterable[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [features(t) for t in texts]
