"""Filter documents by quality rules, the most effective rule first.

Every rule is a condition on a text's measures.  A document is rejected as soon as one rule
fails, so the order of the rules changes the work but not the result.  The order is taken from
the data: each rule runs alone over a small sample, and rules that reject the most documents
per second go first.  All of it consists of column expressions; nothing leaves the JVM.

A null or empty text has no words and fails the base rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.tables import WHITE_SPACE

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once."""
    return F.transform(F.array(value), use)[0]


def _double_runs(hashes: Column, half: int) -> Column:
    """Hash of the run at each word, from those of its halves."""
    return _let(hashes, lambda h: F.zip_with(
        h, F.slice(h, F.lit(half + 1), F.greatest(F.size(h) - half, F.lit(0))),
        lambda a, b: F.xxhash64(a, b)))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside a run of ``window`` (a power of two) words that the text holds twice or more.

    Runs are compared by 64-bit hashes: the hash of a run is made from those of its halves.
    Only texts with a repeated run sort their hashes to find where the repeats are.
    """
    hashes, half = F.transform(words, lambda w: F.xxhash64(w)), 1
    while half < window:
        hashes = _double_runs(hashes, half)
        half *= 2
    runs = _let(hashes, lambda h: F.slice(h, F.lit(1),
                                          F.greatest(F.size(h) - (window - 1), F.lit(0))))

    def covered(own: Column) -> Column:
        numbered = F.sort_array(F.transform(own, lambda h, i: F.struct(h.alias("h"),
                                                                       i.alias("i"))))
        starts = _let(numbered, lambda s: F.filter(
            F.transform(s, lambda x, i: F.when(
                (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return _let(F.sort_array(starts), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(
                F.get(p, i + 1) - x, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r))
                .otherwise(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Add the word, symbol and repetition counts of each text; clashing columns are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.drop(*[c for c in docs.columns if c.lower() in MEASURES])
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    return (docs.withColumn("_words", words).withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines")))
                .cast("long"),
                "n_repeat_words": repeated_words(F.col("_words"))})
            .drop("_words", "_lines"))


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Conditions that reject a document, on its text and its measures."""
    words = F.col("n_words")
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    capitals = F.regexp_count("text", F.lit(r"\p{Lu}"))
    return {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "word_length": ~F.col("word_chars").between(2 * words, 15 * words),
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n")),
        "capitals": capitals > 0.5 * letters,
        "few_letters": letters < 0.6 * F.col("word_chars"),
        "exclamations": F.regexp_count("text", F.lit("[!?]")) > 0.3 * words,
        "same_word_twice": F.regexp_count(
            "text", F.lit(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]+)\x20\1(?![^\x20\x09-\x0D])"))
        > 0.15 * words,
    }


def order_rules(measured: DataFrame, rules: dict[str, Column], sample_rows: int = 1000
                ) -> list[str]:
    """Rule names by rejected documents per second, on the first ``sample_rows`` rows.

    A poor sample can cost time but never change a verdict.
    """
    sample = measured.limit(sample_rows).cache()

    def rejected(condition: Column) -> tuple[float, int]:
        query = sample.agg(F.count_if(condition))
        query.collect()  # compiles the query, and fills the cache at the first call
        start = time.perf_counter()
        count = query.collect()[0][0]
        return time.perf_counter() - start, count

    overhead, _ = rejected(F.lit(False))
    found = {name: rejected(rule) for name, rule in rules.items()}
    sample.unpersist()
    return sorted(rules, key=lambda r: (-found[r][1] / max(found[r][0] - overhead, 1e-3), r))


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True for documents that pass every rule; a rule runs only if those before it passed."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], False).otherwise(verdict)
    return verdict


def apply_rules(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``; clashing columns are replaced."""
    rules = rules or default_rules()
    measured = measure(docs)
    measured = measured.drop(*[c for c in measured.columns
                               if c.lower() in ("base_failed", "kept")])
    order = order_rules(measured, rules)
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(F.col("base_failed"), False)
                        .otherwise(cascade(rules, order))))
