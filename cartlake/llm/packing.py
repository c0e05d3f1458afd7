"""Pack tokenized documents into training sequences of equal cost.

Each task tokenizes its documents and packs them pool by pool, so that nothing is shuffled and
memory is bounded.  A document's cost grows linearly with its length and, through attention,
with its square.  Documents are placed from the longest to the shortest, each into the
sequence of the lowest cost that still has room.  A pool opens only as many sequences as its
tokens fill; a document that fits nowhere whole is cut over the rooms that are left.

A null text is an empty document: it consists of its end token.  Repeated rows are packed as
often as they occur.  A text that is longer than a pool forms a pool of its own.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

END = array("I", [1]).tobytes()
POOL_TOKENS = 1 << 20
# Rare words fill the cache of ids; it starts anew at this size, so that it stays small.
CACHED_WORDS = 500_000
# The split pattern that belongs to the byte-level vocabulary.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The vocabulary's mark between documents.  In a text it is one token, the first id after the ranks.
MARK = "<|endoftext|>"
DOUBLE_SPACE = re.compile(r"\s\s")


class WordIds(dict):
    """Token ids of words as little-endian bytes, computed at the first use of each word."""

    def __init__(self, ranks_file: str):
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.mark = array("I", [len(ranks)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = array("I", self.encoding.encode_ordinary(word)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if MARK in text:
            return self.mark.join(map(self._encode, text.split(MARK)))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        """The ids of a text without marks.

        Tokens never cross a single space between two other characters, so a text without
        double white space is the sum of its words.
        """
        if "\0" in text or DOUBLE_SPACE.search(text):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


def assign(lengths: list[int], capacity: int = 2048, attention: float = 1 / 4096
           ) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of the pieces of one pool."""
    pieces, full, rest = [], 0, []
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for k in range(whole):
            pieces.append((doc, k * capacity, capacity, full + k, 0))
        full += whole
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    n = -(-sum(r[0] for r in rest) // capacity)
    room, cost = np.full(n, capacity), np.zeros(n)
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = room >= length
            k = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part = min(length, int(room[k]))
            pieces.append((doc, start, part, full + k, capacity - int(room[k])))
            room[k] -= part
            cost[k] += part * (1 + attention * part)
            length, start = length - part, start + part
    return pieces


def pack(docs: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """One row per piece: doc_id, start, doc_tokens, sequence_id, offset and ids.

    ``ids`` holds the token ids as little-endian 32-bit integers.  Sequence ids are unique
    over all tasks, and the same whenever a task is run again on the same input.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(ranks_file)
        base = TaskContext.get().partitionId() << 36
        ids, tokens, size = [], [], 0

        def pool() -> pd.DataFrame:
            nonlocal base
            rows = assign([len(t) // 4 for t in tokens], capacity)
            out = pd.DataFrame(
                [(ids[d], s, len(tokens[d]) // 4, base + q, o, tokens[d][4 * s: 4 * (s + n)])
                 for d, s, n, q, o in rows],
                columns=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])
            base += 1 + max(r[3] for r in rows)
            return out

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc)
                tokens.append((words.encode(text) if isinstance(text, str) else b"") + END)
                size += len(tokens[-1]) // 4
                if size >= POOL_TOKENS:
                    yield pool()
                    ids, tokens, size = [], [], 0
        if ids:
            yield pool()

    return docs.select("doc_id", "text").mapInPandas(
        packed, f"doc_id {kind}, start long, doc_tokens long, sequence_id long, "
                "offset long, ids binary")


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
