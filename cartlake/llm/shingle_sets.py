"""Sets of hashed word shingles, and the signatures by which similar sets find each other.

Two sets of sizes r and s are similar if their Jaccard index is at least 0.8; then they differ
in at most (r + s) / 9 members.  The universe of hashes is cut into equal segments, as many as
suits a band of sizes.  If two sets differ in d members, then among any d + 1 segments one holds
the same members of both.  With one-deletion neighbourhoods, a segment may even differ in one
member, so half as many segments do.  A set therefore indexes its first segments that hold
members, until there are enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from cartlake.llm.byte_batches import byte_groups, word_hashes

SHINGLE = 5
# Mean members of a segment, without and with one-deletion neighbourhoods.
SEGMENT_MEMBERS = (3.0, 6.0)
# What a segment of one member costs, in signatures: many texts may share that member.
LONE_MEMBER_COST = 4.0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles, with A-Z in lower case.

    A text of fewer words than a shingle is one shingle; without words its set is empty.
    """
    for _, data, starts, ends in byte_groups(texts, pad=1):
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        words, begin = word_hashes(data)
        words = mix(words)
        first, last = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
        whole = np.zeros(max(0, len(words) - SHINGLE + 1), dtype=np.uint64)
        for k in range(SHINGLE):
            whole = whole * np.uint64(0x9E3779B97F4A7C15) + words[k: k + len(whole)]
        whole = mix(whole)
        for a, b in zip(first.tolist(), last.tolist()):
            if b - a >= SHINGLE:
                yield np.unique(whole[a: b - SHINGLE + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mix(np.array([short], np.uint64) + word)[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


@cache
def bands() -> np.ndarray:
    """Smallest size of each band; a similar set lies in the same band or in the next."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 5 // 4 + 1)
    return np.array(sizes)


@cache
def allocation(band: int) -> tuple[int, bool]:
    """(segments, whether to index one-deletion neighbourhoods) of a band, by cost.

    The cost is the number of signatures, and more for segments that likely hold one member.
    """
    size = int(bands()[band])
    differ = size // 4
    costs = []
    for deletions in (False, True):
        segments = max(1, round(size / SEGMENT_MEMBERS[deletions]))
        needed = differ // (1 + deletions) + 1
        mean = size / segments
        lone = mean * np.exp(-mean) if segments > 1 else float(size == 1)
        costs.append((needed * (1 + deletions * mean + LONE_MEMBER_COST * lone)
                      + (1e9 if needed > segments else 0), segments, deletions))
    _, segments, deletions = min(costs)
    return segments, deletions


def signatures(members: np.ndarray) -> np.ndarray:
    """Signatures of a set for its own band and for the band below; the band is their low byte."""
    n = len(members)
    if not n:
        return np.zeros(0, dtype=np.int64)
    band = int(np.searchsorted(bands(), n, side="right")) - 1
    out = [_segment_signatures(members, band, n // 4)]
    if band:
        out.append(_segment_signatures(members, band - 1, (n + int(bands()[band]) - 1) // 9))
    return np.concatenate(out).view(np.int64)


def _segment_signatures(members: np.ndarray, band: int, differ: int) -> np.ndarray:
    segments, deletions = allocation(band)
    needed = differ // (1 + deletions) + 1
    # Members are sorted, so each segment of the universe is one slice of them.
    place = ((members >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(place, prepend=np.uint64(1 << 40)))
    sizes = np.diff(starts, append=len(members))
    enough = np.flatnonzero(np.cumsum(sizes > deletions) >= needed)
    last = enough[0] + 1 if len(enough) else len(starts)
    values = mix(members)
    held = np.add.reduceat(values, starts)[:last]
    salt = mix(place[starts[:last]] + np.uint64(band << 40) + np.uint64(1))
    out = [mix(held + salt)]
    if deletions:
        own = np.repeat(np.arange(last), sizes[:last])
        rest = (held[own] - values[: len(own)])[sizes[own] > 1]
        out.append(mix(rest + salt[own][sizes[own] > 1]))
    if not len(enough):
        # Two sets with too few filled segments are still sure to share one of their
        # n - ceil(0.8 n) + 1 smallest members.
        out.append(mix(members[: len(members) // 5 + 1] + np.uint64(band + 7)))
    signed = np.concatenate(out)
    return (signed & ~np.uint64(255)) | np.uint64(band)


def sketch(members: np.ndarray, band: int) -> np.ndarray:
    """Parities of the numbers of members in each of many bins, as 64-bit words.

    The sketches of two sets differ in no more bits than the sets in members.  With four bins for
    each member few differences cancel out, so that sets just short of similar are told apart.
    """
    words = int(bands()[band]) // 16 + 2
    bins = ((mix(members + np.uint64(3)) >> np.uint64(32)) * np.uint64(64 * words)
            ) >> np.uint64(32)
    odd = (np.bincount(bins.astype(np.int64), minlength=64 * words) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)
