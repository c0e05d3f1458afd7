"""Split a web page into its leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("script style head template noscript svg textarea select button iframe "
                   "object canvas title".split())
# What a head can hold.  Anything else ends it, since its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style "
                    "template title".split())
RAW = frozenset(("script", "style", "textarea", "title"))
CLOSES_ITSELF = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))

# A quote opens an attribute's value only right behind its equals sign.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
                 r"""((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>|<[!?/][^>]*>|<[!?/a-zA-Z][^>]*\Z""", re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""",
                   re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # tags, and words of class, id and role, from the outside in
    linked: float  # share of the characters that are links


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order; broken markup is read as far as it goes."""
    out: list[Block] = []
    if not isinstance(page, str):
        return out
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = hidden = links = at = 0

    def close_block() -> None:
        nonlocal linked
        if not pieces:
            return
        text = "".join(pieces)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            path = tuple(name for tag, names in stack if tag not in INLINE for name in names)
            out.append(Block(text, path, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def pop(to: int) -> None:
        nonlocal hidden, links
        for tag, _ in stack[to:]:
            hidden -= tag in HIDDEN
            links -= tag == "a"
        del stack[to:]

    def end_head() -> None:
        while stack and stack[-1][0] == "head":
            pop(len(stack) - 1)

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at: tag.start() if tag else len(page)]
        if hidden and text and not text.isspace():
            end_head()
        if text and not hidden:
            pieces.append(text)
            linked += len(text) if links else 0
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close_block()
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    pop(depth)
                    break
            continue
        if name not in IN_HEAD:
            end_head()
        if name in VOID or tag[3].endswith("/"):
            continue
        if name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        if name in CLOSES_ITSELF:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    pop(depth)
                    break
                if stack[depth][0] not in INLINE:
                    break
        words = [w.lower() for m in NAMES.finditer(tag[3])
                 for w in NAME_WORD.findall(m[1] or m[2] or m[3] or "")] if tag[3] else ()
        stack.append((name, (name, *("." + w for w in words))))
        hidden += name in HIDDEN
        links += name == "a"
    close_block()
    return out
