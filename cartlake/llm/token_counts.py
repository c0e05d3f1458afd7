"""Count the tokens of documents without making their ids.

A byte-level tokenizer first cuts a text into words and never joins two of them, so a text has
as many tokens as its words have together.  The job counts the pieces of each distinct word of
the corpus once, stores them, and joins them to the words of every document:

* ``COMMON_WORDS`` of the most frequent words, a fixed number, are sent to all tasks.  They make
  up most of every text, and a join on them would gather a frequent word's rows in one task.
* The remaining words of a document, each rare, are joined by a shuffle.

A null or empty text has no token.  Repeated rows are counted one by one.  A special string in a
text is one token, as the library has it.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructType

from cartlake.session import run_folder

COMMON_WORDS = 200_000
# Distinct words that a task gathers before it passes them on.
GATHERED_WORDS = 300_000
# Long texts are split into parts of about this many characters.
PART = 1 << 20

PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No word goes on behind such a character, since a space can only begin a word.
BREAK = regex.compile(r"[!-~](?= )")

WORDS = (StructType().add("known", LongType())
         .add("rare", MapType(StringType(), IntegerType())))


class Words:
    """Cuts texts into words as the tokenizer does, and counts the tokens of words."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def split(self, text: str) -> list[str]:
        """The words of a text without special strings.

        Whether a character is a letter depends on the Unicode version, so texts with characters
        that are new to Python are split by the tokenizer itself.
        """
        if text.isascii() or not any(unicodedata.category(c) == "Cn" for c in set(text)):
            return PATTERN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def of(self, text: str) -> tuple[Counter, int]:
        """(how often each word occurs in the text, number of special strings in it)."""
        found, parts = Counter(), self.special.split(text)
        for part in parts:
            start = 0
            while start < len(part):
                cut = BREAK.search(part, start + PART)
                end = cut.end() if cut else len(part)
                found.update(self.split(part[start:end]))
                start = end
        return found, len(parts) - 1

    def tokens(self, words: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]


def lexicon(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(word, times, tokens) of every distinct word of the texts."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, found = Words(vocabulary), Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words.of(text)[0])
                if len(found) >= GATHERED_WORDS:
                    yield pd.DataFrame({"word": list(found), "times": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "times": list(found.values())},
                           columns=["word", "times"]).astype({"word": object, "times": "int64"})

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Words(vocabulary)
        for batch in batches:
            yield pd.Series(words.tokens(batch.tolist()), dtype="int64")

    return (docs.select("text").where("text <> ''").mapInPandas(gather, "word string, times long")
            .groupBy("word").agg(F.sum("times").alias("times"))
            .withColumn("tokens", F.pandas_udf(tokens, LongType())("word")))


def count_tokens(docs: DataFrame, vocabulary_file: str,
                 common_words: int = COMMON_WORDS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each row of ``doc_id, text``.

    ``vocabulary_file`` is a byte-level vocabulary of the tokenizers library.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "token-counts")
    lexicon(docs, vocabulary).write.parquet(f"{folder}/lexicon")
    entries = spark.read.parquet(f"{folder}/lexicon")
    top = (entries.where("length(word) <= 64").orderBy(F.desc("times"), "word")
           .limit(common_words).select("word", "tokens").toArrow())
    common = dict(zip(top["word"].to_pylist(), top["tokens"].to_pylist()))

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = Words(vocabulary)
        for batch in batches:
            rows = []
            for text in batch:
                found, known = words.of(text or "")
                rare = {}
                for word, times in found.items():
                    tokens = common.get(word)
                    if tokens is None:
                        rare[word] = times
                    else:
                        known += times * tokens
                rows.append((known, rare))
            yield pd.DataFrame(rows, columns=["known", "rare"])

    (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                 .alias("n_bytes"), F.monotonically_increasing_id().alias("row"),
                 F.pandas_udf(measure, WORDS)("text").alias("words"))
     .select("doc_id", "n_bytes", "row", "words.*").write.parquet(f"{folder}/documents"))
    measured = spark.read.parquet(f"{folder}/documents")
    rest = (measured.select("row", F.explode("rare").alias("word", "times"))
            .join(entries.select("word", "tokens"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("rest")))
    return (measured.join(rest, "row", "left")
            .select("doc_id", "n_bytes",
                    (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens")))


def default_vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
