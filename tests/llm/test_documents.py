"""Corpus jobs on small documents made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlake.llm import (jaccard_join, language_id, packing, quality_classifier, quality_rules,
                          secret_scan, source_mixing, substring_dedup, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def corpus() -> list[str | None]:
    """Plain texts, copies with few and many changes, shared passages and odd rows."""
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "  \n ", "one", "one two three", "ONE two  three",
                               "été \U0001f600 naïve", "a" * 300, "ab " * 200]
    passage = words(rng, 60)
    for size in (6, 9, 30, 80, 250):
        base = words(rng, size).split()
        for edits in (0, 0, 1, 2, size // 30, size // 12):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
        texts.append(" ".join(base[: size // 2]) + "\n" + passage + "\n" + words(rng, size))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The corpus with extra columns whose names clash with those of results."""
    rows = [(i, t, "x", 1.0, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(corpus())]
    return spark.createDataFrame(
        rows, "doc_id long, text string, spans string, score double, source string").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingles(text: str | None) -> set:
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[k: k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def test_similar_documents_form_the_components_of_all_pairs(docs, empty):
    sets = [shingles(t) for t in corpus()]
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = jaccard_join.with_components(docs).collect()
    assert len(found) == len(sets)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id])
    assert jaccard_join.with_components(empty).count() == 0


def test_documents_of_one_signature_are_not_gathered(spark, monkeypatch):
    """Copies meet in their task; later only one row of each group of documents has the key."""
    monkeypatch.setattr(jaccard_join, "GROUPED_SIGNATURES", 100)
    text = " ".join(f"w{i}" for i in range(40))
    own = len(jaccard_join.signatures(next(jaccard_join.shingle_sets([text]))))
    rows = spark.range(400).selectExpr("id", f"'{text}' text").repartition(4)
    signed = rows.mapInPandas(jaccard_join._sign, "signature long, id long, head long")
    groups = 400 // -(-100 // own)
    assert signed.where("head is null").groupBy("signature").count().where(
        f"count > {groups + 8}").isEmpty()
    shared = jaccard_join.shared_signatures(rows)
    assert shared.where("first > id").isEmpty()
    assert shared.select("id").distinct().count() == 400
    links = shared.where("first < id").groupBy("id").agg(F.min("first"))
    assert links.count() == 399


def test_removed_bytes_are_those_of_earlier_windows(docs, empty):
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(corpus()):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k: k + 100] in seen:
                gone[k: k + 100] = True
            seen.add(data[k: k + 100])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs,
                       bytes(b for b, g in zip(data, gone) if not g))
    assert any(e[1] for e in expected.values())
    for row in substring_dedup.remove_repeats(docs).collect():
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id]
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_contexts_that_share_only_their_anchor_are_not_sorted():
    rng = np.random.default_rng(5)
    shared = bytes(rng.integers(97, 123, 140, dtype=np.uint8)).decode()
    rest = [bytes(rng.integers(97, 123, 150, dtype=np.uint8)).decode() for _ in range(4)]

    def kept(middle: str) -> list[bool]:
        texts = [rest[0] + middle + rest[1], rest[2] + middle + rest[3]]
        rows = pd.concat(substring_dedup._context_rows([pd.DataFrame({"doc_id": [1, 2],
                                                                      "text": texts})]))
        rows = rows[rows.groupby("key")["body"].transform("nunique") > 1].assign(
            bytes=lambda r: [texts[d - 1].encode()[a:b]
                             for d, a, b in zip(r["doc_id"], r["start"], r["stop"])])
        return substring_dedup.may_share(rows).tolist() if len(rows) else []

    assert any(kept(shared))
    short = [kept(shared[i:i + 70]) for i in range(70)]
    assert any(short) and not any(map(any, short))


def test_measures_equal_plain_counts(docs, empty):
    texts = corpus()
    for row in quality_rules.apply_rules(docs).collect():
        text = texts[row.doc_id] or ""
        own = WORD.findall(text)
        runs = [tuple(own[k: k + 8]) for k in range(len(own) - 7)]
        inside = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(own), sum(map(len, own)), len(inside), len(lines) - len(set(lines)))
        assert not (row.base_failed and row.kept)
    assert quality_rules.apply_rules(empty).count() == 0


def test_rule_order_does_not_change_verdicts(docs):
    rules = quality_rules.default_rules()
    measured = quality_rules.measure(docs)
    kept = [[r[0] for r in measured.orderBy("doc_id").select(quality_rules.cascade(rules, order))
             .collect()] for order in (sorted(rules), sorted(rules, reverse=True))]
    assert kept[0] == kept[1]


def test_secrets_and_their_linked_parts(spark):
    # All credentials here are made up for the test.
    token = "Zx81kQp0LmN7tYvB3wRs"
    texts = ['say "Secret" = abcdef then token: abc', "key AKIA" + "Q7" * 8, "f" * 23 + " " + "a1" * 12,
             f"login: maria\nhost https://db.example.org\n{token}", f"only {token} here",
             f"login: maria\n\n{token}", None, "", f"login: maria {'x ' * 400}{token}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scanned = secret_scan.scan(rows)
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], r.text[s.start: s.stop]) for s in r.secrets]
             for r in scanned.collect()}
    assert found[0] == [("assign", 'Secret" = abcdef')]
    assert [k for k, _ in found[1]] == ["access"]
    assert found[2] == [("hex", "a1" * 12)]
    assert [k for k, _ in found[3]] == ["user", "endpoint", "token"]
    assert [found[i] for i in (4, 5, 6, 7, 8)] == [[]] * 5
    clean = {r.doc_id: r.text for r in secret_scan.redact(scanned).collect()}
    assert token not in clean[3] and token in clean[4] and clean[6] is None


def test_a_long_finding_is_near_what_follows_and_precedes_it(spark):
    # The token and the address are made up for the test.
    token, url = "Zx81kQp0LmN7tYvB3wRs", "https://files.example.org/" + "x/" * 1000
    texts = [f"{url} {token}", f"{token} {url}", f"{url} {'y ' * 190}{token}",
             f"{url} {'y ' * 210}{token}", f"{token} {'y ' * 210}{url}", f"{url}\n\n{token}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [r.text[s.start: s.stop] for s in r.secrets]
             for r in secret_scan.scan(rows).collect()}
    assert [found[i] for i in range(6)] == [[url, token], [token, url], [url, token], [], [], []]


def test_mixture_keeps_every_document_and_meets_the_weights(spark, docs, empty):
    rows = [(i, "word " * (1 + i % 5), "big" if i % 10 else None) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix(table, max_repeats=3.0)
    by_source = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("n_tokens").alias("n"), F.countDistinct("doc_id").alias("ids"),
        F.max("pass").alias("last"), F.first("weight").alias("weight")).collect()}
    total = sum(r.n for r in by_source.values())
    assert sum(r.ids for r in by_source.values()) == 4000
    for r in by_source.values():
        assert r.n / total == pytest.approx(r.weight, rel=0.01)
    assert by_source[None].last == 2 and by_source["big"].last == 0
    part = source_mixing.mix(table, budget=6000)
    assert part.agg(F.sum("n_tokens")).first()[0] == pytest.approx(6000, rel=0.02)
    assert source_mixing.mix(docs).select("doc_id").distinct().count() == len(corpus())
    assert source_mixing.mix(empty).count() == 0


def test_estimated_tokens_are_near_the_real_ones_in_every_script(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["今天天气很好，我们去公园散步吧。学习语言需要时间和耐心。" * 40,
             "今日はとても良い天気ですから、公園へ散歩に行きましょう。" * 40,
             "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะกันเถอะ" * 40,
             "Сегодня очень хорошая погода, пойдём гулять в парк. " * 40]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", source_mixing.n_tokens(F.col("text")).alias("n")).collect()
    for row in found:
        real = len(tokenizer.encode(row.text, add_special_tokens=False).ids)
        assert 2 / 3 < row.n / real < 3 / 2


def test_exponent_meets_a_target_entropy():
    _, weights = source_mixing.temperature_weights({"a": 900, "b": 90, "c": 10}, None, 0.9)
    entropy = -sum(w * np.log(w) for w in weights.values()) / np.log(3)
    assert entropy == pytest.approx(0.9, abs=1e-6)


def test_sequences_hold_every_token_once(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
                .tobytes() for t in corpus()]
    pieces = packing.pack(docs, packing.default_ranks_file(), capacity=64)
    rows = pieces.orderBy("doc_id", "start").collect()
    for i, ids in enumerate(expected):
        assert b"".join(bytes(r.ids) for r in rows if r.doc_id == i) == ids
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(ends.values()) <= 64
    assert packing.pack(empty, packing.default_ranks_file()).count() == 0


def _samples(spark, n: int = 400):
    """Made-up texts of two languages; every fourth shouts and counts as bad."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        lang, letters = ("xa", "aeioklm") if i % 2 else ("xb", "uyrstzn")
        text = " ".join("".join(rng.choices(letters, k=5)) for _ in range(rng.randint(5, 60)))
        rows.append((i, text.upper() + "!!" if i % 4 == 0 else text, lang, int(i % 4 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_languages_of_unseen_texts(spark, docs, empty):
    samples = _samples(spark)
    model = language_id.fit(samples.where("doc_id < 200"))
    unseen = language_id.identify(samples.where("doc_id >= 200"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in unseen]) > 0.98
    odd = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2))
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language_id.fit(samples.where("false")) is None
    assert language_id.identify(docs, None).where("lang_pred <> 'und'").count() == 0


def test_quality_of_unseen_texts(spark, docs):
    samples = _samples(spark)
    model = quality_classifier.fit(samples, samples.where("doc_id < 200"))
    unseen = quality_classifier.score(samples.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in unseen]) > 0.95
    scores = [r.score for r in quality_classifier.score(docs, model).collect()]
    assert len(scores) == len(corpus()) and all(0 <= s <= 1 for s in scores)
    untrained = quality_classifier.fit(samples, samples.where("false"))
    assert untrained.scores(["text", None]).tolist() == [0.5, 0.5]


def test_digests_are_those_of_the_ids(docs):
    row = (packing.pack(docs.where("doc_id = 3"), packing.default_ranks_file())
           .select("ids", F.crc32("ids").alias("crc"), F.sha2("ids", 256).alias("sha")).first())
    assert row.crc == zlib.crc32(row.ids) and row.sha == hashlib.sha256(row.ids).hexdigest()


def test_packed_ids_are_those_of_the_library():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(token_counts.default_vocabulary_file())
    words = packing.WordIds(packing.default_ranks_file())
    for text in ("<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>'s", "<|endoftext|",
                 "it's  two\n\n lines "):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), dtype=np.uint32).tolist() == expected


def test_exact_copies_join_the_components_of_their_first_copy(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words, "end"])
    other = " ".join(f"v{i}" for i in range(30))
    rows = [(9, text), (4, text), (7, text), (5, near), (6, near), (1, other), (8, " \n"),
            (10, " \n"), (11, ""), (12, ""), (13, None), (14, None),
            # An id with two texts links by either of them.
            (3, text), (3, other), (2, "one two"), (15, "one two"), (16, "One  two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = docs.selectExpr("doc_id as id", "text")
    assert {tuple(r) for r in jaccard_join.exact_copies(plain).collect()} == {
        (4, 7), (4, 9), (5, 6), (2, 15)}
    found = {(r.doc_id, r.component_id) for r in jaccard_join.with_components(docs).collect()}
    assert found == {(i, 1) for i in (1, 3, 4, 5, 6, 7, 9)} | {(i, 2) for i in (2, 15, 16)} | {
        (i, i) for i in (8, 10, 11, 12, 13, 14)}


def test_signature_groups_come_in_small_parts(monkeypatch):
    """Ten documents share 50 signatures and have 20 each of their own."""
    monkeypatch.setattr(jaccard_join, "ROWS_SENT", 64)
    found = [np.concatenate([np.arange(50), 1000 * d + np.arange(20)]) for d in range(1, 11)]
    parts = list(jaccard_join._grouped(list(range(1, 11)), found))
    assert max(map(len, parts)) <= 64
    rows = pd.concat(parts)
    assert len(rows) == 250 + 500
    assert rows["head"].isna().sum() == 250
    assert set(rows["head"].dropna()) == {1}


def test_stages_pass_texts_to_python_in_small_batches(spark, docs, tmp_path):
    session = spark.newSession()
    table = session.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    corpus_pipeline.secrets(session, table, str(tmp_path))

    @F.pandas_udf("long")
    def rows_together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    assert table.coalesce(1).select(F.max(rows_together("text"))).first()[0] < 1000
