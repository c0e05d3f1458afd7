"""Find credentials in texts, and link the parts of credentials that come in several pieces.

Some findings speak for themselves: an assignment to a password-like name, an access key id, a
long hexadecimal string.  Others are weak: a random-looking token, a user name or an endpoint
is a secret's part only if its counterpart is near.  One pass over each text collects both.  An
interval join then keeps a weak finding only if a finding of another role (identifier, secret
or endpoint) lies in the same paragraph, with at most ``reach`` characters between them.  The
join runs on blocks of ``reach`` characters, and a finding is in every block that it covers, so no
document, however long, compares all of its findings.

A null text has no findings.  Repeated rows are scanned one by one, whatever their ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.tables import replace_column
from cartlake.session import checkpoint_root

# Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "token", "user", "endpoint")
STRONG = 3
IDENTIFIER, SECRET, ENDPOINT = 0, 1, 2
ROLES = (SECRET, IDENTIFIER, SECRET, SECRET, IDENTIFIER, ENDPOINT)

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
USER = re.compile(r"""(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
                  r"""[A-Za-z0-9._@-]{3,}""", re.ASCII | re.IGNORECASE)
ENDPOINT_URL = re.compile(r"""[a-z][a-z0-9+]{1,20}://[^\s"'<>]+""")

FOUND = "array<struct<start:int,kind:int,stop:int,scope:int>>"


def findings(text: str | None) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, paragraph) of every finding, in code points, by start and kind."""
    if not isinstance(text, str):
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    strong = sorted((start, end) for start, _, end in found)
    weak = [(m.start(), 3, m.end()) for m in TOKEN.finditer(text) if _looks_random(m[0])]
    if ":" in text or "=" in text:
        weak += [(m.start(), 4, m.end()) for m in USER.finditer(text)]
    if "://" in text:
        weak += [(m.start(), 5, m.end()) for m in ENDPOINT_URL.finditer(text)]
    found += _apart(weak, strong)
    out, scope, seen = [], 0, 0
    for start, kind, end in sorted(found):
        scope += text.count("\n\n", seen, start)
        seen = max(seen, start)
        out.append((start, kind, end, scope))
    return out


def _looks_random(token: str) -> bool:
    return (any(c.isdigit() for c in token) and any(c.isupper() for c in token)
            and any(c.islower() for c in token))


def _apart(weak: list, strong: list) -> list:
    """Weak findings that overlap no strong one."""
    out, i = [], 0
    for start, kind, end in sorted(weak):
        while i < len(strong) and strong[i][1] <= start:
            i += 1
        if i == len(strong) or strong[i][0] >= end:
            out.append((start, kind, end))
    return out


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every finding, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", kinds[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def scan(docs: DataFrame, reach: int = 400, keep_text: bool = True) -> DataFrame:
    """Add ``secrets``, the findings of each row by start; a column of that name is replaced.

    The findings are checkpointed, so that texts are scanned once.  ``keep_text=False`` leaves
    the texts out of the checkpoint and of the result.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "kind", "stop", "scope"), f))
                              for f in findings(t)] for t in texts], dtype=object)

    rows = replace_column(docs, "secrets", found("text"))
    rows = rows if keep_text else rows.drop("text")
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    parts = rows.where(F.size("secrets") > 0).select("_row", F.explode("secrets").alias("part"))
    role = F.array(*[F.lit(r) for r in ROLES])[F.col("part.kind")]
    first, last = F.floor(F.col("part.start") / reach), F.floor(F.col("part.stop") / reach)
    near = parts.select("_row", F.col("part").alias("other"), role.alias("other_role"),
                        F.explode(F.sequence(first - 1, last + 1)).alias("block"))
    weak = parts.where(F.col("part.kind") >= STRONG).select(
        "_row", "part", role.alias("role"), F.explode(F.sequence(first, last)).alias("block"))
    between = (F.greatest("w.part.start", "n.other.start")
               - F.least("w.part.stop", "n.other.stop"))
    linked = (weak.alias("w").join(
        near.alias("n"),
        (F.col("w._row") == F.col("n._row")) & (F.col("w.block") == F.col("n.block"))
        & (F.col("w.part.scope") == F.col("n.other.scope"))
        & (F.col("w.role") != F.col("n.other_role"))
        & (between <= reach), "left_semi")
        .groupBy("_row").agg(F.collect_set("part").alias("_linked")))
    strong = F.filter("secrets", lambda s: s["kind"] < STRONG)
    both = F.sort_array(F.concat(strong, F.coalesce("_linked", F.array().cast(FOUND))))
    return rows.join(linked, "_row", "left").withColumn("secrets", both).drop("_row", "_linked")


def redact(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every finding of ``secrets`` in ``text`` by a mark; overlapping ones together."""
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, s, mark) for t, s in zip(texts, spans)], dtype=object)

    hit = F.size("secrets") > 0
    return scanned.withColumn("text", F.when(hit, cleaned("text", "secrets"))
                              .otherwise(F.col("text")))


def _masked(text: str | None, spans, mark: str) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at: span["start"]], mark]
        at = max(at, span["stop"])
    return "".join([*parts, text[at:]])
