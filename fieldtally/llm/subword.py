"""Text classifier on averaged subword embeddings with a softmax, trained by stochastic gradient descent.

A text's features are its words and its character n-grams, hashed to a fixed number of buckets. Each bucket
has a learned vector; a text is the average of its features' vectors, and a linear softmax gives the class
probabilities. Because averaging and the output layer are both linear, a trained model is kept as one score
per bucket and class, and prediction averages those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fieldtally.llm.text import chunks, mixed, words

_FACTORS = tuple(np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def feature_buckets(texts: Sequence[str | None], buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of the texts: character trigrams, words and pairs of neighbouring words.

    Returns for each kind the buckets and how many belong to each text. A word that follows itself gives the
    same pair whatever the word, which makes repetition visible. Every text starts with a boundary mark, so null
    and empty texts have features too.
    """
    codes = [("\n" + (t if isinstance(t, str) else "")).encode("utf-32-le", "surrogatepass") for t in texts]
    cps = np.frombuffer(b"".join([*codes, b"\0" * 8]), np.uint32)
    gram = cps[:-2] * _FACTORS[0] + cps[1:-1] * _FACTORS[1] + cps[2:] * _FACTORS[2]
    gram = (gram ^ (gram >> np.uint32(15))) * _FACTORS[1]
    bits = buckets.bit_length() - 1
    w = words(texts)
    pair = w.hashes * _PAIR
    pair[1:] += w.hashes[:-1]
    pair[1:][w.hashes[1:] == w.hashes[:-1]] = 1
    single, double = w.hashes >> np.uint64(64 - bits), mixed(pair) >> np.uint64(64 - bits)
    return [
        ((gram >> np.uint32(32 - bits)).astype(np.int64), np.array([len(c) // 4 for c in codes])),
        (single.astype(np.int64), w.per_text),
        (double.astype(np.int64), w.per_text),
    ]


def feature_counts(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and the share of its features in each."""
    found = np.concatenate([f for f, _ in feature_buckets([text], buckets)])
    ids, counts = np.unique(found, return_counts=True)
    return ids.astype(np.int32), (counts / found.size).astype(np.float32)


def sums_by_text(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Sum consecutive rows for each text; texts without rows get zeros."""
    out = np.zeros((len(per_text), values.shape[1]))
    some = per_text > 0
    if some.any():
        out[some] = np.add.reduceat(values, (np.cumsum(per_text) - per_text)[some], axis=0, dtype=np.float64)
    return out


@dataclass
class SubwordModel:
    """Scores per bucket and class, class names, and the temperature that calibrates the probabilities."""

    classes: list
    scores: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.empty((len(texts), len(self.classes)))
        for a, b in chunks(texts, 1 << 17):
            kinds = feature_buckets(texts[a:b], len(self.scores))
            sums = sum(sums_by_text(self.scores[found], per_text) for found, per_text in kinds)
            out[a:b] = sums / sum(per_text for _, per_text in kinds)[:, None]
        return out

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """Class probabilities of each text, over all its characters."""
        return softmax(self.logits(texts) / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence,
    buckets: int,
    dims: int = 12,
    epochs: int = 3,
    rate: float = 1.0,
    held_aside: float = 0.2,
    seed: int = 7,
) -> tuple[SubwordModel, np.ndarray]:
    """Fit a model and return it with the calibrated top probabilities of the texts held aside.

    The last ``held_aside`` share of a random order takes no part in the fit; the temperature is the one that
    makes those texts' labels likeliest. With fewer than two classes there is nothing to learn: the only class gets
    probability 1.
    """
    classes = sorted(set(labels))
    if len(classes) < 2:
        return SubwordModel(classes, np.zeros((buckets, len(classes)), np.float32)), np.empty(0)
    number = {c: i for i, c in enumerate(classes)}
    y = np.array([number[c] for c in labels])
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / dims, (buckets, dims)).astype(np.float32)
    output = np.zeros((dims, len(classes)), np.float32)
    order = rng.permutation(len(y))
    aside = order[: int(len(y) * held_aside)]
    fit = order[len(aside) :]
    steps, done = epochs * max(len(fit), 1), 0
    for _ in range(epochs):
        for i in rng.permutation(fit):
            ids, share = features[i]
            step = rate * (1 - done / steps)
            hidden = share @ vectors[ids]
            z = hidden @ output
            error = np.exp(z - z.max())
            error /= error.sum()
            error[y[i]] -= 1
            back = output @ error
            output -= step * 0.25 * np.outer(hidden, error)
            # Shares are small, so a feature's step is scaled by the number of distinct features.
            vectors[ids] -= (step * np.sqrt(len(ids)) * share)[:, None] * back
            done += 1
    model = SubwordModel(classes, (vectors @ output).astype(np.float32))
    if not len(aside):
        return model, np.empty(0)
    logits = np.stack([features[i][1] @ model.scores[features[i][0]] for i in aside]).astype(np.float64)
    grid = np.geomspace(0.1, 50, 51)
    loss = [-np.log(softmax(logits / t)[np.arange(len(aside)), y[aside]] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    return model, softmax(logits / model.temperature).max(axis=1)
