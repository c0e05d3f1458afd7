"""Find repeated strings by merging the Burrows-Wheeler transforms of shards."""

from __future__ import annotations

import numpy as np

END = 255  # never part of UTF-8


def sort_rotations(text: np.ndarray) -> np.ndarray:
    """Start of every rotation of ``text`` in order, by doubling the compared length."""
    rank, length = text.astype(np.int64), 1
    while True:
        pair = rank * (rank.max() + 1) + np.roll(rank, -length)
        order = np.argsort(pair, kind="stable")
        steps = np.diff(pair[order], prepend=-1) != 0
        rank = np.empty(len(text), dtype=np.int64)
        rank[order] = np.cumsum(steps) - 1
        if steps.all() or length > len(text):
            return order
        length *= 2


def repeated_blocks(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, block) of every rotation of the joined shards; equal blocks share ``depth`` bytes.

    Each shard is sorted alone.  The merged order starts as one shard after the other.  One
    step of refinement reads the merged transform, in which every rotation is preceded by two
    bytes, and sorts the shard numbers by these: the order is then right for two bytes more.
    A block splits where the preceding bytes or the block they came from change, which gives
    the common prefixes.  No suffix is compared again.  ``depth`` is even.
    """
    orders = [sort_rotations(s) for s in shards]
    before = np.concatenate([(np.roll(s, 2).astype(np.uint16) << 8 | np.roll(s, 1))[o]
                             for s, o in zip(shards, orders)])
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in shards])])
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), np.diff(offsets))
    block = np.zeros(len(source), dtype=np.int32)
    # Where the transforms' entries stand in the merged order: shard by shard, each in its order.
    place = np.arange(len(source))
    for _ in range(depth // 2):
        merged = np.empty(len(source), dtype=np.uint16)
        merged[place] = before
        order = np.argsort(merged, kind="stable")
        source, pair, old = source[order], merged[order], block[order]
        split = np.empty(len(source), dtype=bool)
        split[0] = False
        split[1:] = (pair[1:] != pair[:-1]) | (old[1:] != old[:-1])
        block = np.cumsum(split, dtype=np.int32)
        place = np.argsort(source, kind="stable")
    starts = np.empty(len(source), dtype=np.int64)
    starts[place] = np.concatenate([o + a for o, a in zip(orders, offsets)])
    return starts, block
