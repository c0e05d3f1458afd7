"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks.  Each block is described by hashed vectors of its tag path and
of its words, by its length and by how much of it is links.  A bidirectional LSTM in numpy reads
the whole sequence and labels every block as main text or not, so a block is judged within its
document.

The labeller learns from a bounded sample of the pages themselves.  Where a page names its
regions plainly (an article, a menu, a footer), these names are the labels.  Further training
pages are dealt from the same texts into other layouts, so that the labeller also knows pages
with sidebars, notices, forms and comments, or without an article element.

Null and empty pages, and pages without main text, give an empty text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.html_blocks import Block, blocks
from cartlake.llm.tables import replace_column

PATH_SIZE, WORD_SIZE = 512, 256
INPUTS = PATH_SIZE + WORD_SIZE + 3
STEP_BLOCKS = 4096
# Training reads longer pages in parts of this many blocks, from anywhere in the page.
WINDOW_BLOCKS = 60

# Names of regions that hold the main text, and of those that do not.
MAIN = ("article", "main", ".article", ".content", ".post", ".entry", ".story", ".main",
        ".text", ".body")
OTHER = ("nav", "header", "footer", "aside", "form", ".ad", ".ads", ".advert", ".advertisement",
         ".banner", ".promo", ".sponsored", ".sidebar", ".widget", ".related", ".menu", ".nav",
         ".navbar", ".navigation", ".breadcrumb", ".header", ".footer", ".cookie", ".notice",
         ".consent", ".popup", ".newsletter", ".subscribe", ".comment", ".comments", ".reply",
         ".share", ".social", ".login", ".search", ".copyright")


class Buckets(dict):
    """Hash buckets of names, computed once each."""

    def __init__(self, size: int):
        self.size = size

    def __missing__(self, name: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[name] = zlib.crc32(name.encode("utf-8", "surrogatepass")) % self.size
        return self[name]


PATHS, WORDS = Buckets(PATH_SIZE), Buckets(WORD_SIZE)


def inputs(page: list[Block]) -> np.ndarray:
    """One row of inputs per block."""
    out = np.zeros((len(page), INPUTS), dtype=np.float32)
    words = [b.text.split(" ") for b in page]
    counts = np.array([len(w) for w in words])
    cells = np.repeat(np.arange(len(page)) * WORD_SIZE, counts) + np.fromiter(
        map(WORDS.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
    out[:, PATH_SIZE: PATH_SIZE + WORD_SIZE] = np.bincount(
        cells, minlength=len(page) * WORD_SIZE).reshape(-1, WORD_SIZE) / counts[:, None]
    for row, block in zip(out, page):
        row[list(map(PATHS.__getitem__, block.path))] = 1
    out[:, -3] = np.log1p(counts) / 4
    out[:, -2] = [b.linked for b in page]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Reader:
    """One direction of the LSTM: weights of the inputs and of the previous state."""

    w: np.ndarray
    u: np.ndarray

    def read(self, rows: np.ndarray, order: np.ndarray, mask: np.ndarray,
             keep: list | None = None) -> np.ndarray:
        """States (page, step, hidden) along ``order``, the input row of each page and step.

        ``keep`` collects what training needs.
        """
        pages, steps = mask.shape
        size = len(self.u)
        given = (rows @ self.w)[order.T]
        h, c = np.zeros((pages, size), given.dtype), np.zeros((pages, size), given.dtype)
        out = np.zeros((pages, steps, size), given.dtype)
        for t in range(steps):
            z = given[t] + h @ self.u
            gates, fresh = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size:])
            i, f, o = gates[:, :size], gates[:, size: 2 * size], gates[:, 2 * size:]
            on = mask[:, t: t + 1]
            new_c = f * c + i * fresh
            if keep is not None:
                keep.append((h, c, i, f, o, fresh, new_c, on))
            h, c = np.where(on, o * np.tanh(new_c), h), np.where(on, new_c, c)
            out[:, t] = h
        return out

    def gradients(self, rows: np.ndarray, order: np.ndarray, mask: np.ndarray, keep: list,
                  d_out: np.ndarray):
        pages, steps, size = d_out.shape
        d_h, d_c = np.zeros((pages, size)), np.zeros((pages, size))
        d_given, d_u = np.zeros((pages, steps, 4 * size)), np.zeros_like(self.u)
        for t in range(steps - 1, -1, -1):
            h, c, i, f, o, fresh, new_c, on = keep[t]
            d_h = d_h + d_out[:, t]
            squashed = np.tanh(new_c)
            own_c = (d_c + d_h * o * (1 - squashed ** 2)) * on
            d_z = np.concatenate([own_c * fresh * i * (1 - i), own_c * c * f * (1 - f),
                                  d_h * on * squashed * o * (1 - o),
                                  own_c * i * (1 - fresh ** 2)], axis=1)
            d_given[:, t] = d_z
            d_u += h.T @ d_z
            d_h = np.where(on, 0, d_h) + d_z @ self.u.T
            d_c = np.where(on, own_c * f, d_c)
        return rows[order[mask]].T @ d_given[mask], d_u


def _orders(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of each page from first to last, from last to first, and which steps exist."""
    n = np.array(lengths)[:, None]
    start, step = np.cumsum(n, axis=0) - n, np.arange(max(lengths))[None, :]
    mask = step < n
    return np.where(mask, start + step, 0), np.where(mask, start + n - 1 - step, 0), mask


def _turned(mask: np.ndarray) -> np.ndarray:
    """The step at which the backward reader meets each step of a page, and vice versa."""
    step = np.arange(mask.shape[1])[None, :]
    return np.where(mask, mask.sum(axis=1, keepdims=True) - 1 - step, step)


@dataclass
class BlockLabeller:
    forward: Reader
    backward: Reader
    out: np.ndarray  # last entry: bias

    def states(self, rows: np.ndarray, orders, kept=(None, None)) -> np.ndarray:
        """What both directions know at each step of each page."""
        there, back, mask = orders
        turned = _turned(mask)
        behind = self.backward.read(rows, back, mask, kept[1])
        return np.concatenate([self.forward.read(rows, there, mask, kept[0]),
                               np.take_along_axis(behind, turned[..., None], axis=1)], axis=2)

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each block is main text."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            steps, take = len(pages[order[0]]), 0
            while take < len(order) and (take + 1) * len(pages[order[take]]) <= STEP_BLOCKS:
                take += 1
            part, order = order[: max(1, take)], order[max(1, take):]
            rows = inputs([b for i in part for b in pages[i]])
            states = self.states(rows, _orders([len(pages[i]) for i in part]))
            values = states @ self.out[:-1] + self.out[-1]
            for i, row in zip(part, values):
                out[i] = row[: len(pages[i])] > 0
        return out

    def texts(self, pages) -> list[str]:
        split = [blocks(p) for p in pages]
        return [" ".join(b.text for b, main in zip(page, labels) if main)
                for page, labels in zip(split, self.label(split))]


def named_label(path: tuple[str, ...]) -> bool | None:
    """Whether the innermost region that has a telling name is main text."""
    for name in reversed(path):
        if name in MAIN or name in OTHER:
            return name in MAIN
    return None


def _dealt_page(rng, main: list[Block], other: list[Block]) -> tuple[list[Block], list[bool]]:
    """A training page: texts of known role in a layout drawn at random."""
    def wrap(depth: int) -> tuple[str, ...]:
        return tuple(rng.choice(["div", "section", "table", "td", "ul"]) for _ in range(depth))

    def region(names) -> tuple[str, ...]:
        name = str(rng.choice(names))
        return (str(rng.choice(["div", "section"])), name) if name[0] == "." else (name,)

    outer = ("html", "body", *wrap(rng.integers(0, 3)))
    home = region(MAIN) if rng.random() < 0.8 else ()
    page: list[Block] = []
    labels: list[bool] = []

    def boilerplate(inside: tuple[str, ...]) -> None:
        own = inside + region(OTHER)
        for _ in range(rng.integers(1, 7)):
            # Comments and promotions read like main text; only their place tells them apart.
            source = other if rng.random() < 0.6 else main
            block = source[rng.integers(len(source))]
            page.append(Block(block.text, own + wrap(rng.integers(0, 2)) + (
                str(rng.choice(["li", "p", "div", "h3"])),), float(rng.random() < 0.4)))
            labels.append(False)

    for _ in range(rng.integers(1, 4)):
        boilerplate(outer)
    start = rng.integers(len(main))
    for k, block in enumerate(main[start: start + rng.integers(2, 12)]):
        leaf = "h1" if k == 0 else str(rng.choice(["p", "p", "p", "h2", "li", "blockquote", "pre"]))
        page.append(Block(block.text, outer + home + wrap(rng.integers(0, 2)) + (leaf,),
                          0.3 * float(rng.random() < 0.1)))
        labels.append(True)
        if rng.random() < 0.05:
            boilerplate(outer + home)
    for _ in range(rng.integers(0, 4)):
        boilerplate(outer)
    return page, labels


def train(pages: list[str], steps: int = 300, hidden: int = 12, batch: int = 16,
          rate: float = 0.01, seed: int = 5) -> BlockLabeller:
    """Fit the labeller by Adam on named regions and on dealt pages, in equal parts."""
    rng = np.random.default_rng(seed)
    split = [b for b in map(blocks, pages) if b]
    named = [[(b, named_label(b.path)) for b in page] for page in split]
    main = [b for page in named for b, label in page if label] or [Block("text", (), 0.0)]
    other = [b for page in named for b, label in page if label is False] or main
    named = [page for page in named if all(label is not None for _, label in page)]

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape)

    model = BlockLabeller(Reader(weights(INPUTS, 4 * hidden), weights(hidden, 4 * hidden)),
                          Reader(weights(INPUTS, 4 * hidden), weights(hidden, 4 * hidden)),
                          weights(2 * hidden + 1))
    values = [model.forward.w, model.forward.u, model.backward.w, model.backward.u, model.out]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        dealt, wanted = [], []
        for k in range(batch):
            if named and k % 2:
                page = named[rng.integers(len(named))]
                if len(page) > WINDOW_BLOCKS:
                    start = rng.integers(1 - WINDOW_BLOCKS, len(page))
                    page = page[max(0, start): start + WINDOW_BLOCKS]
                own, labels = [b for b, _ in page], [label for _, label in page]
            else:
                own, labels = _dealt_page(rng, main, other)
            dealt += own
            wanted.append(labels)
        kept: tuple[list, list] = ([], [])
        rows, orders = inputs(dealt), _orders([len(w) for w in wanted])
        there, back, mask = orders
        states = model.states(rows, orders, kept)
        target = np.zeros(mask.shape)
        target[mask] = np.concatenate(wanted)
        error = (_sigmoid(states @ model.out[:-1] + model.out[-1]) - target) * mask / mask.sum()
        d_states = error[..., None] * model.out[:-1]
        d_back = np.take_along_axis(d_states[..., hidden:], _turned(mask)[..., None], axis=1)
        grads = [*model.forward.gradients(rows, there, mask, kept[0], d_states[..., :hidden]),
                 *model.backward.gradients(rows, back, mask, kept[1], d_back),
                 np.append((states * error[..., None]).sum(axis=(0, 1)), error.sum())]
        for v, g, m, s in zip(values, grads, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    for reader in (model.forward, model.backward):
        reader.w, reader.u = reader.w.astype(np.float32), reader.u.astype(np.float32)
    return model


def fit(pages: DataFrame, sample_pages: int = 300) -> BlockLabeller:
    """Train on ``sample_pages`` different pages, chosen by a hash; only these reach the driver."""
    rows = pages.where(F.length("html") > 0).select("html", F.xxhash64("html").alias("place"))
    last = (rows.select("place").distinct().orderBy("place").limit(sample_pages)
            .agg(F.max("place")).first()[0])
    chosen = (rows.where(F.col("place") <= F.lit(last)).groupBy("place")
              .agg(F.first("html").alias("html")).collect())
    return train([r.html for r in sorted(chosen, key=lambda r: r.place)])


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """Add ``text``, the main text of each page; an input column of that name is replaced."""
    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.texts(batch.iloc[k: k + 256]) for k in range(0, len(batch), 256)]
            yield pd.Series([t for part in parts for t in part], dtype=object)

    return replace_column(pages, "text", main_text("html"))
