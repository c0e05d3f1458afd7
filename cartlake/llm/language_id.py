"""Identify languages with a string kernel.

Two texts are as similar as the byte runs of one to three bytes that both hold, each counted
once (a blended-spectrum presence kernel), relative to how many each holds.  A few texts of
every language serve as Nystroem landmarks: a text is described by its similarity to each.  A
one-versus-rest kernel ridge regression turns these similarities into one value per language.
Texts are scored in batches by two matrix products, in the tasks that read them.

A text that is null or has no letter gets the language ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.byte_batches import byte_groups
from cartlake.llm.tables import replace_column

UNKNOWN = "und"
LENGTHS = (1, 2, 3)


def _codes(data: np.ndarray) -> list[np.ndarray]:
    """Per run length, a code of the run that starts at each byte; the length is part of it."""
    wide = data.astype(np.int32)
    two = (wide[:-1] << 8) | wide[1:]
    three = (two[:-1] << 8) | wide[2:]
    return [wide, two, three]


class Spectrum:
    """The byte runs that landmarks hold, numbered; others cannot add to a similarity."""

    def __init__(self, texts: list[str]):
        found: list[list[np.ndarray]] = [[] for _ in LENGTHS]
        for _, data, starts, ends in byte_groups([t.lower() for t in texts], group_bytes=0,
                                                 pad=2):
            for n, (own, codes) in enumerate(zip(found, _codes(data))):
                own.append(np.unique(codes[starts[0]: max(starts[0], ends[0] - n)]))
        self.runs = [np.unique(np.concatenate(x)) for x in found]
        self.size = sum(map(len, self.runs))

    def columns(self) -> list[np.ndarray]:
        """For each length, the column of every possible run; unknown runs share the last."""
        out, at = [], 0
        for n, runs in zip(LENGTHS, self.runs):
            table = np.full(1 << (8 * n), self.size, dtype=np.int32)
            table[runs] = np.arange(at, at + len(runs))
            at += len(runs)
            out.append(table)
        return out

    def presence(self, texts, columns: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (index of the first text, rows of unit length) for batches of texts."""
        lowered = (t.lower() if isinstance(t, str) else None for t in texts)
        for first, data, starts, ends in byte_groups(lowered, pad=2):
            rows = np.zeros((len(starts), self.size + 1), dtype=bool)
            flat, width = rows.ravel(), self.size + 1
            owner = np.repeat(np.arange(len(starts)) * width, ends - starts + 2)
            for table, codes in zip(columns, _codes(data)):
                flat[owner[: len(codes)] + table[codes]] = True
            known = rows[:, :-1].astype(np.float32)
            yield first, known / np.sqrt(np.maximum(known.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    spectrum: Spectrum
    landmarks: np.ndarray  # one row of unit length for each landmark
    weights: np.ndarray  # landmarks by languages

    def predict(self, texts, columns=None) -> tuple[np.ndarray, np.ndarray]:
        """(language, score from 0 to 1) of each whole text."""
        names = np.array(self.languages, dtype=object)
        best, score = np.empty(len(texts), dtype=object), np.zeros(len(texts))
        for first, rows in self.spectrum.presence(texts, columns or self.spectrum.columns()):
            values = (rows @ self.landmarks.T) @ self.weights
            at = slice(first, first + len(rows))
            best[at] = names[values.argmax(axis=1)]
            score[at] = np.clip(values.max(axis=1), 0, 1)
        return best, score


def train(texts: list[str], languages: list[str], landmarks: int = 32,
          ridge: float = 1e-3) -> LanguageModel:
    """Ridge regression on the similarities to the first ``landmarks`` texts of each language."""
    names = sorted(set(languages))
    given = np.array(languages, dtype=object)
    marks = np.concatenate([np.flatnonzero(given == x)[:landmarks] for x in names])
    spectrum = Spectrum([texts[i] for i in marks])
    rows = np.concatenate([r for _, r in spectrum.presence(texts, spectrum.columns())])
    kernel = (rows @ rows[marks].T).astype(np.float64)
    target = (given[:, None] == np.array(names, dtype=object)).astype(np.float64)
    left = kernel.T @ kernel + ridge * len(texts) * (kernel[marks] + 1e-6 * np.eye(len(marks)))
    weights = np.linalg.solve(left, kernel.T @ target)
    return LanguageModel(names, spectrum, rows[marks], weights.astype(np.float32))


def fit(docs: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Train on at most ``per_language`` documents of each language, chosen by a hash.

    Only their texts reach the driver.  Rows without a language or without a letter teach
    nothing; None if no row is left.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Ids are ranked without their texts, from a share of each language that holds enough rows.
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items()
                           for x in (k, min(1.0, 3 * per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (usable.select("doc_id", "lang").where(draw < share[F.col("lang")])
           .withColumn("_rank", F.row_number().over(order))
           .where(F.col("_rank") <= per_language).select("doc_id").distinct())
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: (r.lang, r.doc_id, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``; input columns of these names are replaced."""
    if model is None:
        known = replace_column(docs, "lang_pred", F.lit(UNKNOWN))
        return replace_column(known, "score", F.lit(0.0))

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = model.spectrum.columns()
        for texts in batches:
            lang, score = model.predict(texts, columns)
            yield pd.DataFrame({"lang": lang, "score": score})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predicted("text")).withColumn("_letter", has_letter)
    found = replace_column(found, "lang_pred",
                           F.when(F.col("_letter"), F.col("_found.lang")).otherwise(UNKNOWN))
    found = replace_column(found, "score",
                           F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0))
    return found.drop("_found", "_letter")
