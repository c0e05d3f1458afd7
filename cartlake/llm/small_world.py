"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

BATCH = 256


def _top(ids: np.ndarray, sims: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best columns of each row, best first, and their positions."""
    if ids.shape[1] > k:
        at = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    else:
        at = np.broadcast_to(np.arange(ids.shape[1]), ids.shape)
    order = np.argsort(-np.take_along_axis(sims, at, 1), axis=1, kind="stable")
    at = np.take_along_axis(at, order, 1)
    return np.take_along_axis(ids, at, 1), np.take_along_axis(sims, at, 1), at


class SmallWorld:
    """Layers of links: each layer holds a sixteenth of the nodes of the layer below it."""

    def __init__(self, vectors: np.ndarray, links: int = 16, beam: int = 48, seed: int = 3):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        self.links = links
        n = len(vectors)
        order = np.random.default_rng(seed).permutation(n)
        sizes = [n]
        while sizes[-1] > BATCH:
            sizes.append(-(-sizes[-1] // links))
        self.layers: list[np.ndarray] = []
        self.top = order[: sizes[-1]]
        for size in reversed(sizes):
            layer = np.full((n, 2 * links), -1, dtype=np.int32)
            nodes = order[:size]
            for k in range(0, size, BATCH):
                self._insert(layer, nodes[k: k + BATCH], k > 0, beam)
            self.layers.append(layer)

    def _insert(self, layer: np.ndarray, new: np.ndarray, started: bool, beam: int) -> None:
        own = self.vectors[new]
        among = own @ own.T
        np.fill_diagonal(among, -2)
        ids, sims = np.broadcast_to(new, among.shape), among
        if started:
            seen, near = self._descend(own, [*self.layers, layer], beam)
            ids, sims = np.concatenate([seen, ids], 1), np.concatenate([near, sims], 1)
        ids, sims, _ = _top(ids, sims, beam)
        chosen = self._diverse(np.where(sims > -2, ids, -1), sims, self.links)
        layer[new, : self.links] = chosen
        # Each chosen node links back; one with too many links keeps the most diverse.
        rows, columns = np.nonzero(chosen >= 0)
        ends, starts = chosen[rows, columns], new[rows]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        nodes, first, counts = np.unique(ends, return_index=True, return_counts=True)
        added = np.full((len(nodes), counts.max(initial=0)), -1, dtype=np.int32)
        added[np.repeat(np.arange(len(nodes)), counts),
              np.arange(len(ends)) - np.repeat(first, counts)] = starts
        for k in range(0, len(nodes), BATCH):
            part = nodes[k: k + BATCH]
            ids = np.concatenate([layer[part], added[k: k + BATCH]], 1)
            sims = np.einsum("qd,qkd->qk", self.vectors[part], self.vectors[ids])
            ids, sims, _ = _top(ids, np.where(ids >= 0, sims, -2), ids.shape[1])
            layer[part] = self._diverse(ids, sims, 2 * self.links)

    def _diverse(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Choose candidates that are closer to the node than to any chosen one; then the rest.

        Without this, a node among many near copies would only link to copies.
        """
        picked = self.vectors[ids]
        between = picked @ picked.transpose(0, 2, 1)
        valid = ids >= 0
        good = np.zeros(ids.shape, dtype=bool)
        closest = np.full(ids.shape, -2, dtype=np.float32)
        for j in range(ids.shape[1]):
            good[:, j] = valid[:, j] & (sims[:, j] > closest[:, j]) & (good.sum(1) < most)
            closest = np.where(good[:, j: j + 1], np.maximum(closest, between[:, j]), closest)
        # A repeated candidate is as close to itself as can be, so it is never chosen twice.
        repeated = np.zeros(ids.shape, dtype=bool)
        by_id = np.argsort(ids, axis=1, kind="stable")
        ordered = np.take_along_axis(ids, by_id, 1)
        np.put_along_axis(repeated, by_id[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
        rank = np.where(good, 0, np.where(valid & ~repeated, 1, 2))
        at = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(rank, at, 1) < 2, np.take_along_axis(ids, at, 1), -1)
        if out.shape[1] < most:
            out = np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)
        return out

    def _descend(self, queries: np.ndarray, layers: list, beam: int):
        """Walk down the layers, with a narrow beam above the last."""
        sims = queries @ self.vectors[self.top].T
        ids, sims, _ = _top(np.broadcast_to(self.top, sims.shape), sims, 4)
        for k, layer in enumerate(layers):
            ids, sims = self._beam(layer, queries, ids, sims, beam if k == len(layers) - 1 else 8)
        return ids, sims

    def _beam(self, layer: np.ndarray, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray,
              beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links of the best nodes until the best ``beam`` have all been followed."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[rows, ids] = True
        followed = np.zeros(ids.shape, dtype=bool)
        live = np.arange(len(queries))
        done_ids = np.full((len(queries), beam), -1, dtype=np.int64)
        done_sims = np.full((len(queries), beam), -2, dtype=np.float32)
        while len(live):
            _, _, at = _top(ids, np.where(followed, -3, sims), at_once)
            ready = ~np.take_along_axis(followed, at, 1) & (np.take_along_axis(sims, at, 1) > -2)
            np.put_along_axis(followed, at, True, 1)
            next_ids = layer[np.take_along_axis(ids, at, 1)]
            next_ids = np.where(ready[..., None], next_ids, -1).reshape(len(live), -1)
            fresh = ~seen[live[:, None], next_ids] & (next_ids >= 0)
            next_ids = np.where(fresh, next_ids, -1)
            row, column = np.nonzero(fresh)
            seen[live[row], next_ids[row, column]] = True
            near = np.full(next_ids.shape, -2, dtype=np.float32)
            near[row, column] = np.einsum("nd,nd->n", queries[live[row]],
                                          self.vectors[next_ids[row, column]])
            # Two followed nodes can share a link; only its first copy stays.
            by_id = np.argsort(next_ids, axis=1, kind="stable")
            ordered = np.take_along_axis(next_ids, by_id, 1)
            copies = np.zeros(next_ids.shape, dtype=bool)
            np.put_along_axis(copies, by_id[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
            near[copies] = -2
            ids = np.concatenate([ids, next_ids], 1)
            sims = np.concatenate([sims, near], 1)
            followed = np.concatenate([followed, near == -2], 1)
            ids, sims, at = _top(ids, sims, beam)
            followed = np.take_along_axis(followed, at, 1) | (sims == -2)
            over = followed.all(axis=1)
            if over.any():
                done_ids[live[over], : ids.shape[1]] = ids[over]
                done_sims[live[over], : ids.shape[1]] = sims[over]
                live, ids, sims, followed = live[~over], ids[~over], sims[~over], followed[~over]
        return done_ids, done_sims

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of the best ``beam`` nodes found for each query; -1 if fewer."""
        return self._descend(np.ascontiguousarray(queries, dtype=np.float32), self.layers, beam)

    def within(self, queries: np.ndarray, least: float, beam: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs of at least this similarity.

        A beam that is full of such nodes may hide more, so those queries go on with wider
        beams until one ends below the threshold or holds every node.
        """
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0, int))]
        open_ = np.arange(len(queries))
        while len(open_):
            wider = []
            step = max(1, min(BATCH, 50_000_000 // (len(self.vectors) + 1)))
            for k in range(0, len(open_), step):
                part = open_[k: k + step]
                ids, sims = self.search(queries[part], beam)
                full = (sims[:, -1] >= least) & (beam < len(self.vectors))
                row, column = np.nonzero((sims >= least) & ~full[:, None])
                found.append((part[row], ids[row, column]))
                wider.append(part[full])
            open_, beam = np.concatenate(wider), 4 * beam
        return tuple(np.concatenate(x) for x in zip(*found))
