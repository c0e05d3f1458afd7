"""Remove strings of 100 bytes that already occur earlier in a corpus.

Every window of 100 bytes is anchored at its smallest hashed run of 40 bytes, so equal windows
have equal anchors.  Neighbouring windows with one anchor form a context.  Contexts meet by the
hash of their anchor, one short row each:

* An anchor that occurs once belongs to no repeated string.
* A context that equals an earlier one is repeated as a whole.
* Contexts that share an anchor but differ elsewhere may share some windows.  Their bytes are
  fetched and form suffix-sorted shards, whose Burrows-Wheeler transforms are merged to find
  the strings of 100 bytes that several contexts hold.

Earlier means a smaller ``doc_id``, or the same one and a smaller start.  Rows that repeat an id
are the same document: they lose the same bytes, and none to each other.  A null text is empty,
and texts under 100 bytes lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from cartlake.llm.byte_batches import WORD_BASE, WORD_INVERSE, byte_groups, powers
from cartlake.llm.shingle_sets import mix
from cartlake.llm.suffix_blocks import END, repeated_blocks
from cartlake.llm.tables import small_side
from cartlake.session import checkpoint_root

LENGTH = 100
ANCHOR = 40
POSITION_BITS = 30
BATCH_BYTES = 1 << 18
SHARD_BYTES = 1 << 16
SPAN = StructType().add("start", IntegerType()).add("stop", IntegerType())
KEPT = (StructType().add("kept", BinaryType()).add("n_removed", LongType())
        .add("n_spans", LongType()))


def contexts(texts, length: int = LENGTH, anchor: int = ANCHOR):
    """Yield (text, anchor hash, context hash, start, end) arrays for batches of texts."""
    reach = length - anchor + 1
    for first, data, starts, ends in byte_groups(texts):
        if len(data) < length:
            continue
        running = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * powers(WORD_BASE, len(data)), dtype=np.uint64, out=running[1:])
        back = powers(WORD_INVERSE, len(data) + 1)
        runs = mix((running[anchor:] - running[:-anchor]) * back[: len(data) - anchor + 1])
        low = np.uint64((1 << POSITION_BITS) - 1)
        least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: width - reach], least[reach - width:])
        at = (least & low).astype(np.int64)
        # Windows that would leave their text belong to nothing.
        owner = np.repeat(np.arange(len(starts)), ends - starts)[: len(at)]
        whole = np.arange(len(at)) + length <= ends[owner]
        change = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1])
                                                | (owner[1:] != owner[:-1])
                                                | (whole[1:] != whole[:-1])]))
        stop = np.append(change[1:], len(at)) - 1 + length
        keep = whole[change]
        begin, stop = change[keep], stop[keep]
        own = owner[begin]
        body = mix((running[stop] - running[begin]) * back[begin]
                   + (stop - begin).astype(np.uint64))
        yield (first + own, runs[at[begin]].view(np.int64), body.view(np.int64),
               begin - starts[own], stop - starts[own])


def _context_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for text, key, body, start, stop in contexts(batch["text"]):
            yield pd.DataFrame({"key": key, "body": body, "doc_id": ids[text],
                                "start": start.astype(np.int32), "stop": stop.astype(np.int32)})


@F.pandas_udf(ArrayType(BinaryType()))
def _cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """The bytes of some spans of each text."""
    out = []
    for text, begin, end in zip(texts, starts, stops):
        data = text.encode("utf-8", "surrogatepass")
        out.append([data[a:b] for a, b in zip(begin, end)])
    return pd.Series(out, dtype=object)


def _resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated parts of contexts, which arrive by anchor; an anchor's contexts stay together."""
    parts, size = [], 0
    for batch in batches:
        last = parts[-1]["key"].iloc[-1] if parts else None
        new = np.flatnonzero(batch["key"].ne(batch["key"].shift(fill_value=last or 0)))
        if size >= BATCH_BYTES and len(new):
            parts.append(batch.iloc[: new[0]])
            yield repeated_parts(pd.concat(parts))
            parts, size, batch = [], 0, batch.iloc[new[0]:]
        parts.append(batch)
        size += int(batch["bytes"].str.len().sum())
    if size:
        yield repeated_parts(pd.concat(parts))


def may_share(rows: pd.DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
              sections: int = 8) -> np.ndarray:
    """True for contexts that can hold a window of another context of their anchor.

    Equal windows have their anchor at the same place.  Windows whose places lie in one section
    of the possible ones have all bytes around the anchor in common, but for the section's width.
    A context whose bytes there equal those of no other context, in any section, shares nothing.
    """
    sizes = rows["bytes"].str.len().to_numpy()
    stop = np.cumsum(sizes)
    begin = stop - sizes
    data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * powers(WORD_BASE, len(data)), dtype=np.uint64, out=running[1:])
    back = powers(WORD_INVERSE, len(data) + 1)
    runs = mix((running[anchor:] - running[:-anchor]) * back[: len(data) - anchor + 1])
    key = rows["key"].to_numpy()
    found = np.flatnonzero(runs.view(np.int64) == np.repeat(key, sizes)[: len(runs)])
    # The first run with the anchor's hash is the anchor.
    at = found[np.searchsorted(found, begin)]
    shared = np.zeros(len(rows), dtype=bool)
    edges = np.linspace(0, length - anchor + 1, sections + 1).astype(np.int64)
    for least, most in zip(edges[:-1], edges[1:] - 1):
        # Windows that start ``least`` to ``most`` bytes before the anchor.
        left, right = at - least, at - most + length
        inside = np.flatnonzero((left >= begin) & (right <= stop))
        left, right = left[inside], right[inside]
        common = pd.DataFrame({"key": key[inside],
                               "hash": (running[right] - running[left]) * back[left]})
        shared[inside[common.duplicated(keep=False).to_numpy()]] = True
    return shared


def repeated_parts(rows: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """(doc_id, start, stop) of windows of contexts that an earlier context holds as well."""
    rows = rows[may_share(rows, length)].sort_values(["doc_id", "start"], kind="stable")
    if rows.empty:
        return pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["start"],
                             "stop": rows["start"]})
    sizes = rows["bytes"].str.len().to_numpy() + 1
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(x + bytes([END]) for x in rows["bytes"]), dtype=np.uint8)
    # Whole contexts form at most 200 shards.
    most = max(SHARD_BYTES, len(text) // 200 + int(sizes.max()))
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(most, len(text), most))],
                               len(text)))
    position, block = repeated_blocks(np.split(text, cuts[:-1]), length)
    own = np.searchsorted(ends, position, side="right")
    whole = position + length < ends[own]
    position, block, own = position[whole], block[whole], own[whole]
    ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    start = starts[own] + position - (ends - sizes)[own]
    order = np.lexsort((start, ids[own], block))
    block, doc, start = block[order], ids[own][order], start[order]
    head = np.concatenate([[True], block[1:] != block[:-1]])[: len(block)]
    first = np.flatnonzero(head)[np.cumsum(head) - 1]
    later = (doc != doc[first]) | (start != start[first])
    doc, start = doc[later], start[later].astype(np.int64)
    # Neighbouring windows join into one span.
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    begin = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1])
                                           | (start[1:] > start[:-1] + length)])[: len(doc)])
    stop = np.append(begin[1:], len(doc))[: len(begin)] - 1
    return pd.DataFrame({"doc_id": doc[begin], "start": start[begin].astype(np.int32),
                         "stop": (start[stop] + length).astype(np.int32)})


@F.pandas_udf(ArrayType(SPAN))
def _union(spans: pd.Series) -> pd.Series:
    out = []
    for own in spans:
        merged: list[dict] = []
        for span in sorted(own, key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            else:
                merged.append({"start": span["start"], "stop": span["stop"]})
        out.append(merged)
    return pd.Series(out, dtype=object)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the maximal byte spans that each document repeats from earlier text."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    place = F.struct("doc_id", "start")
    same_key, same_body = Window.partitionBy("key"), Window.partitionBy("key", "body")
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = (docs.mapInPandas(_context_rows,
                               f"key long, body long, doc_id {kind}, start int, stop int")
              .withColumn("n", F.count("*").over(same_key)).where("n > 1")
              .withColumn("first", F.min(place).over(same_body))
              .withColumn("mixed", F.min("body").over(same_key) < F.max("body").over(same_key))
              .withColumn("later", place > F.col("first"))
              .where("later or mixed").select("key", "doc_id", "start", "stop", "later")
              .checkpoint())
    wanted = (shared.where("not later").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "stop", "key")).alias("parts")).checkpoint())
    pieces = (docs.join(small_side(wanted, F.size("parts")), "doc_id")
              .withColumn("bytes", _cut("text", "parts.start", "parts.stop"))
              .select("doc_id", F.explode(F.arrays_zip("parts", "bytes")).alias("p"))
              .select(F.col("p.parts.key").alias("key"), "doc_id",
                      F.col("p.parts.start").alias("start"), F.col("p.bytes").alias("bytes")))
    resolved = (pieces.repartition("key").sortWithinPartitions("key")
                .mapInPandas(_resolve, f"doc_id {kind}, start int, stop int"))
    spans = shared.where("later").select("doc_id", "start", "stop").unionByName(resolved)
    return (spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("s"))
            .select("doc_id", _union("s").alias("spans")))


@F.pandas_udf(KEPT)
def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        own = own if own is not None else ()
        parts, at = [], 0
        for span in own:
            parts.append(data[at: span["start"]])
            at = span["stop"]
        kept = b"".join([*parts, data[at:]])
        rows.append((kept, len(data) - len(kept), len(own)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, n_removed, n_spans): each document's bytes without the repeats."""
    spans = small_side(repeated_spans(docs).checkpoint(), F.size("spans"))
    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .withColumn("found", _without("text", "spans"))
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                    .alias("n_bytes"), "found.*"))
