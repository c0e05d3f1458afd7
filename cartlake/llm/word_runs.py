"""Hash buckets of all runs of one to three words of many texts at once.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A run's
bucket is the CRC-32 of its words, joined by single spaces, modulo the number of buckets.  The
checksums of runs are combined from those of their words, so no run is ever built as a string.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

from cartlake.llm.byte_batches import byte_groups

LONGEST = 3
# Words beyond this many bytes are rare enough to be handled one by one.
LONG_WORD = 64


@cache
def crc_table() -> np.ndarray:
    """Checksum states of single bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


@cache
def shift_tables(power: int) -> np.ndarray:
    """What 2**power zero bytes make of each byte of a checksum, as four tables."""
    values = np.arange(256, dtype=np.uint32)
    tables = np.stack([values << np.uint32(8 * k) for k in range(4)])
    if power == 0:
        return crc_table()[tables & 255] ^ (tables >> 8)
    return _apply(shift_tables(power - 1), _apply(shift_tables(power - 1), tables))


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][(crcs >> 8) & 255]
            ^ tables[2][(crcs >> 16) & 255] ^ tables[3][crcs >> 24])


def joined(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of pairs of strings, from their checksums and the lengths of the second ones."""
    first = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero((lengths >> power) & 1)
        first[chosen] = _apply(shift_tables(power), first[chosen])
    return first ^ second


def word_crcs(data: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word, byte by byte for all words at once."""
    table, order = crc_table(), np.argsort(-lengths, kind="stable")
    start, size = begin[order], lengths[order]
    state = np.full(len(begin), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(min(LONG_WORD, int(size[0]) if len(size) else 0)):
        n = np.searchsorted(-size, -k)  # words of more than k bytes
        state[:n] = table[(state[:n] ^ data[start[:n] + k]) & 255] ^ (state[:n] >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = zlib.crc32(data[begin[i]: begin[i] + lengths[i]])
    return out


def word_runs(texts: Iterable[str | None], buckets: int
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, words per text, run buckets, run owners) text by text.

    Owners count from the first text of the group.  A null text has no words.
    """
    space = np.uint32(zlib.crc32(b" "))
    for first, data, starts, ends in byte_groups(texts, pad=1):
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        inside = ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122)) | (data >= 128)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
        begin, lengths = edges[::2], edges[1::2] - edges[::2]
        owners = np.searchsorted(ends, begin, side="right")
        crcs = word_crcs(data, begin, lengths)
        runs, found, owned = crcs, [crcs], [owners]
        for size in range(1, LONGEST):
            # A run is the run before it that is one word shorter, a space and one more word.
            spaced = joined(runs[:-1], np.full(max(0, len(runs) - 1), space),
                            np.ones(max(0, len(runs) - 1), dtype=np.int64))
            runs = joined(spaced, crcs[size:], lengths[size:])
            same = owners[size:] == owners[: len(runs)]
            found.append(runs[same])
            owned.append(owners[: len(runs)][same])
        yield (first, np.bincount(owners, minlength=len(starts)),
               (np.concatenate(found) % np.uint32(buckets)).astype(np.int64),
               np.concatenate(owned))
