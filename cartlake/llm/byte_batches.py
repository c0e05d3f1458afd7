"""Work on many texts at once: their UTF-8 bytes in one numpy array, group by group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are joined up to this many bytes, so that temporary arrays stay small and in cache.
# A longer text forms a group of its own.
GROUP_BYTES = 1 << 19


def byte_groups(texts: Iterable[str | None], group_bytes: int = GROUP_BYTES,
                pad: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, starts, ends) of consecutive texts.

    A null text has no bytes.  ``pad`` zero bytes follow each text, so that windows of up to
    ``pad + 1`` bytes that start in a text never reach into the next.
    """
    gap = b"\0" * pad
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if parts and size + len(data) > group_bytes:
            yield (first, *_joined(parts, gap))
            first, parts, size = i, [], 0
        parts.append(data)
        size += len(data) + pad
    if parts:
        yield (first, *_joined(parts, gap))


def _joined(parts: list[bytes], gap: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    ends = np.cumsum(lengths + len(gap)) - len(gap)
    return np.frombuffer(gap.join(parts) + gap, dtype=np.uint8), ends - lengths, ends


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each text; 0 where it is empty."""
    out = np.zeros(len(starts))
    full = np.flatnonzero(ends > starts)
    if len(full):
        edges = np.column_stack([starts[full], ends[full]]).ravel()
        out[full] = np.add.reduceat(np.append(values, 0), edges)[::2]
    return out


# Odd base of the words' hashes, and its inverse modulo 2**64.
WORD_BASE = 0x5851F42D4C957F2D
WORD_INVERSE = pow(WORD_BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position) of every word: bytes other than white space and padding.

    The hashes are differences of one running polynomial over all bytes, so that no word is
    handled by itself.
    """
    inside = (data > 32) | ((data > 13) & (data < 32)) | ((data > 0) & (data < 9))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * powers(WORD_BASE, len(data)), dtype=np.uint64, out=running[1:])
    return (running[end] - running[begin]) * powers(WORD_INVERSE, len(data) + 1)[begin], begin
