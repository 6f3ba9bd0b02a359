"""Text blocks of an HTML page with the path of elements around each."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"']+)*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that flow within a line of text; every other element starts a block of its own.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements whose text is a control, a fallback or a template, and never shown as text.
TEXTLESS = frozenset("button datalist noscript select template textarea".split())
#: Rows that the names on a path are hashed to.
PATH_ROWS = 1024

#: How often each row occurs on a path. A path has at most PATH_ROWS of them, however deep it is.
Path = tuple[tuple[int, int], ...]


class Block(NamedTuple):
    text: str
    path: Path
    linked: float


def path_names(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    named = " ".join("".join(found) for found in NAMES.findall(attributes)) if "=" in attributes else ""
    return (tag, *(f".{word}" for word in re.split(r"[^a-z0-9]+", named.lower()) if word))


def path_row(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_ROWS


def path_of(names: Iterable[str]) -> Path:
    return tuple(Counter(map(path_row, names)).items())


def page_blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order, character references decoded, white space single.

    ``linked`` is the share of a block's characters inside links. Scripts, styles,
    comments and form controls have no text; unclosed elements end with those around them.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, list[int]]] = []
    open_tags: Counter[str] = Counter()
    open_rows: dict[int, int] = {}
    parts: list[str] = []
    in_link, link_characters, at = False, 0, 0

    def text_until(end: int) -> None:
        nonlocal link_characters
        if end > at:
            part = html.unescape(page[at:end])
            parts.append(part)
            link_characters += in_link * len(part)

    def finish() -> None:
        nonlocal link_characters
        if parts:
            text = " ".join("".join(parts).split())
            if text and not any(open_tags[tag] for tag in TEXTLESS):
                blocks.append(Block(text, tuple(open_rows.items()), min(1.0, link_characters / len(text))))
            parts.clear()
            link_characters = 0

    def end_last() -> str:
        tag, rows = stack.pop()
        open_tags[tag] -= 1
        for row in rows:
            open_rows[row] -= 1
            if not open_rows[row]:
                del open_rows[row]
        return tag

    for token in TOKEN.finditer(page):
        text_until(token.start())
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not token["end"] if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        finish()
        if token["end"]:
            while open_tags[tag] and end_last() != tag:
                pass
        elif tag not in VOID:
            if tag in SELF_ENDING and stack and stack[-1][0] == tag:
                end_last()
            rows = [path_row(name) for name in path_names(tag, token["attributes"])]
            stack.append((tag, rows))
            open_tags[tag] += 1
            for row in rows:
                open_rows[row] = open_rows.get(row, 0) + 1
    text_until(len(page))
    finish()
    return blocks
