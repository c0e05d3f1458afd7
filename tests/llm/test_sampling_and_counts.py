"""Token counts, resampling and whitening on rows made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from cartlake.llm import embedding_whitening, exact_spectrum, importance_sampling, token_counts

ODD_TEXTS = [None, "", " ", "\n\n \t x", "it's we'll 'tis ''s 'S don't've", "a<|endoftext|>'s b<|end",
             "Été  naïve 　x", "日本語のテキスト 123,456", "౜ new letters \U000323b1\U000323b2 ok",
             "x" * 3000, "a  b   c \r\n d", "emoji 👩‍👩‍👧 ½ ² ①", "tab\tend ", "the the the the"]


def texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh'é.", k=rng.randint(1, 9))) for _ in range(400)]
    return ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 5, "x") for i, t in enumerate(texts(150))]
    rows += [rows[20]] * 3 + [(None, "word " * 30, 5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, rank string").cache()


@pytest.mark.parametrize("common", [0, 50, 100_000])
def test_token_counts_equal_those_of_the_library(docs, monkeypatch, common):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_counts, "PART", 40)
    vocabulary = token_counts.default_vocabulary_file()
    library = Tokenizer.from_file(vocabulary)
    expected = Counter((r.doc_id, len((r.text or "").encode()),
                        len(library.encode(r.text or "", add_special_tokens=False).ids))
                       for r in docs.collect())
    found = token_counts.count_tokens(docs, vocabulary, common)
    assert Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(docs.where("false"), vocabulary, common).count() == 0


def test_texts_are_cut_between_words_only():
    text = " ".join(t for t in ODD_TEXTS if t) * 3
    whole = token_counts.PATTERN.findall(text)
    start, found = 0, []
    for cut in token_counts.BREAK.finditer(text):
        found += token_counts.PATTERN.findall(text[start: cut.end()])
        start = cut.end()
    assert found + token_counts.PATTERN.findall(text[start:]) == whole


def expected_resample(rows: list[tuple], target: list[str | None], percent: int) -> Counter:
    def runs(text: str | None) -> tuple[int, list[int]]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(" ".join(words[k: k + n]).encode()) % 10000
                            for n in (1, 2, 3) for k in range(len(words) - n + 1)]

    own = [runs(text) for _, text in rows]
    corpus, other = Counter(b for _, r in own for b in r), Counter(b for t in target for b in runs(t)[1])
    s, t = corpus.total(), other.total()
    out = []
    for (doc_id, _), (words, found) in zip(rows, own):
        weight = sum(math.floor(1000 * math.log((other[b] + 1) * (s + 10000)
                                                / ((corpus[b] + 1) * (t + 10000)))) for b in found)
        name = f"42:{'' if doc_id is None else doc_id}".encode()
        draw = (int(hashlib.sha256(name).hexdigest()[:8], 16) + 0.5) / 4294967296
        out.append((doc_id, words, len(found), weight,
                    weight + math.floor(-1000 * math.log(-math.log(draw)))))
    enough = sorted((r for r in out if r[1] >= 20),
                    key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    rank = {}
    for place, row in enumerate(enough[: len(enough) * percent // 100], 1):
        rank.setdefault(row, []).append(place)
    return Counter((*r, rank[r].pop() if rank.get(r) else None) for r in out)


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_resampling_equals_a_full_sort(spark, docs, percent):
    target = [None, "", "the the abc", texts(10)[-1]]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_sampling.resample(docs, table, percent).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(map(tuple, found)) == expected_resample(rows, target, percent)
    assert importance_sampling.resample(docs.where("false"), table, percent).count() == 0


@pytest.mark.parametrize("n", [1, 2, 77, 499, 500])
def test_quickselect_finds_each_key(spark, n):
    keys = spark.range(500).selectExpr("struct(cast(id / 7 as int) a, nullif(id, 3) b) key").cache()
    found = keys.select("key", importance_sampling.nth_key(keys, n, pivots=3).alias("n")).first().n
    assert tuple(found) == tuple(keys.orderBy("key").collect()[n - 1].key)


def test_long_words_have_their_own_checksums():
    from cartlake.llm.word_runs import word_runs
    text = "a " + "b" * 64 + " " + "c" * 65 + " é" + "d" * 5000
    (_, words, runs, _), = word_runs([text], 1 << 30)
    own = text.split()
    assert words.tolist() == [4] and sorted(runs) == sorted(
        zlib.crc32(" ".join(own[k: k + n]).encode()) % (1 << 30)
        for n in (1, 2, 3) for k in range(5 - n))


def test_whitened_components_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("-inf")] * 6, [1.0], [1e300] * 6]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:40] + [vectors[0]] * 100 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    found = embedding_whitening.whiten(table).collect()
    x = np.floor(np.array(vectors) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    by_row = {(r.vec_id, r.component): r for r in found}
    assert len(by_row) == len(found) == 4 * 440
    for c in range(1, 5):
        white = (x - fit.mean(axis=0)) @ axes[:, -c] / math.sqrt(values[-c])
        own = np.array([by_row[i, c].whitened for i in range(300)])
        assert min(np.abs(own - white).max(), np.abs(own + white).max()) < 1e-9
        assert math.isclose(by_row[0, c].explained, values[-c] / values.sum(), rel_tol=1e-12)
    for i in range(300):
        row = by_row[i, 1]
        assert row.n == len(fit) and 0 <= row.identity_error < 1e-9
        assert row.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[i], fit.sum(axis=0)))


def test_whitening_of_few_equal_and_flat_vectors(spark):
    def whiten(vectors):
        rows = list(enumerate(vectors))
        return embedding_whitening.whiten(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()

    assert whiten([]) == whiten([None]) == whiten([[1.0, 2.0]] * 3) == []
    line = whiten([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])  # one component has variance
    assert {r.component for r in line} == {1} and line[0].explained == 1
    cross = whiten([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])  # equal variances
    assert len(cross) == 8 and cross[0].identity_error < 1e-12
    large = whiten([[3e9, 0.0], [-3e9, 1.0]])
    assert large[0].deviation is None and large[0].identity_error < 1e-9


def test_exact_polynomial_and_repeated_roots():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], dtype=object)
    chosen = exact_spectrum.needed_primes(matrix)
    poly = exact_spectrum.coefficients({p: exact_spectrum.remainders(matrix, p) for p in chosen})
    assert poly == [1, -7, 15, -9]
    roots = exact_spectrum.largest_roots(poly, 3)
    assert [round(r) for r in roots] == [3, 3, 1]
    assert all(abs(r - round(r)) <= Fraction(1, 1 << 150) for r in roots)
    vectors = exact_spectrum.null_vectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert np.allclose(vectors @ matrix.astype(float), vectors * [[3], [3], [1]], atol=1e-15)
