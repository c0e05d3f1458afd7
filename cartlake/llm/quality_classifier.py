"""Score document quality with averaged subword embeddings.

Every word, every pair of neighbouring words and every run of three and of five bytes of a
text is hashed to a learned vector.  A pair is hashed by the difference of its words, so that
all words that repeat the one before share a vector.
A document is the average of its vectors; a softmax layer turns that average into the
probability of each label.  Vectors and layer are trained together by stochastic gradient
descent in numpy, on a bounded sample of labelled documents.  Scoring runs in the tasks that
read the texts, without a shuffle.

Null and empty texts have no vectors, so they score by the layer's bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.byte_batches import byte_groups, sums, word_hashes
from cartlake.llm.tables import replace_column

HASH_BITS = 17
GRAMS = (3, 5)
# Odd multiplier of the hashes (64-bit golden ratio).
SPREAD = 0x9E3779B97F4A7C15
PAD = max(GRAMS) - 1
# Window of each kind of feature: byte runs, single words, pairs of words.
WINDOWS = (*GRAMS, 1, 2)


def _bucket(codes: np.ndarray, kind: int) -> np.ndarray:
    """Hash codes into the part of the vector table that belongs to their kind."""
    return ((codes * np.uint64(SPREAD)) >> np.uint64(64 - HASH_BITS)).astype(np.int32) + (
        kind << HASH_BITS)


def features(data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """(buckets, positions) of the features that start in ``data``; None: every position."""
    out: list[tuple[np.ndarray, np.ndarray | None]] = []
    wide = data.astype(np.uint64)
    for kind, n in enumerate(GRAMS):
        code = wide[: len(wide) - n + 1].copy()
        for k in range(1, n):
            code = (code << np.uint64(8)) | wide[k: len(wide) - n + 1 + k]
        out.append((_bucket(code, kind), None))
    word, begin = word_hashes(data)
    out.append((_bucket(word ^ (word >> np.uint64(29)), len(GRAMS)), begin))
    step = np.diff(word, prepend=np.uint64(0))
    out.append((_bucket(step ^ (step >> np.uint64(29)), len(GRAMS) + 1), begin))
    return out


def _within(positions: np.ndarray | None, starts: np.ndarray, ends: np.ndarray, n: int):
    """Ranges of the features that belong to each text."""
    if positions is None:
        return starts, np.maximum(starts, ends - n + 1)
    last = np.searchsorted(positions, ends)
    return np.minimum(np.searchsorted(positions, starts) + n - 1, last), last


@dataclass
class QualityModel:
    """What each bucket's vector adds to the margin of label 1 over label 0, and the bias.

    The softmax layer is linear, so it is applied to every vector once, not to every document's
    average.  Tasks thus receive one number for each vector.
    """

    weights: np.ndarray
    bias: float

    def scores(self, texts) -> np.ndarray:
        """Probability of label 1 of each whole text."""
        out = np.zeros(len(texts))
        for first, data, starts, ends in byte_groups(texts, pad=PAD):
            total, count = np.zeros(len(starts)), np.zeros(len(starts))
            for (buckets, positions), n in zip(features(data), WINDOWS):
                a, b = _within(positions, starts, ends, n)
                total += sums(self.weights[buckets], a, b)
                count += b - a
            out[first: first + len(starts)] = total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -500, 500)))


def train(texts: list[str], labels: np.ndarray, dim: int = 8, epochs: int = 4,
          rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over documents in a seeded random order."""
    rng = np.random.default_rng(seed)
    size = len(WINDOWS) << HASH_BITS
    vectors = rng.uniform(-1 / dim, 1 / dim, (size, dim))
    layer, bias = np.zeros((dim, 2)), np.zeros(2)
    rows = []
    for _, data, starts, ends in byte_groups(texts, group_bytes=0, pad=PAD):
        own = [buckets[slice(*(int(x[0]) for x in _within(at, starts, ends, n)))]
               for (buckets, at), n in zip(features(data), WINDOWS)]
        keys, counts = np.unique(np.concatenate(own), return_counts=True)
        rows.append((keys, counts / max(counts.sum(), 1)))
    steps = max(1, epochs * len(rows))
    step = 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            keys, share = rows[i]
            average = share @ vectors[keys]
            z = average @ layer + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[int(labels[i])] -= 1
            lr = rate * (1 - step / steps)
            down = layer @ p
            layer -= lr * np.outer(average, p)
            bias -= 0.1 * lr * p
            vectors[keys] -= (lr * 20 * share)[:, None] * down
            step += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 2500) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Only that many texts reach the driver.  Rows without text or with another label than 0
    or 1 teach nothing.  Without any labelled document, every score is one half.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda r: (r.doc_id, r._label, r.text))
    return train([r.text for r in rows], np.array([r._label for r in rows]))


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the quality score; an input column of that name is replaced."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return replace_column(docs, column, scored("text"))
