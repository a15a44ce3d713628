"""Leaf blocks of an HTML page with the features that tell article text from the rest."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements whose content is no text of the page.
SILENT = "script|style|title|noscript|template|textarea|select|svg|iframe|object"
#: What follows the name in a tag; quotes enclose a value only right after its ``=``.
ATTRIBUTES = r"(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>|<[!?][^>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next one of these begins.
CLOSED_BY_NEXT = {"p": frozenset("p div ul ol dl table section article aside header footer nav form h1 h2 h3 h4 h5 h6 pre blockquote".split()), "li": frozenset(["li"]), "td": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"])}


@dataclass
class Block:
    text: str
    features: list[str] = field(default_factory=list)


def _size(n: int) -> str:
    return str(min(9, n.bit_length()))


def blocks(page: str) -> list[Block]:
    """The non-empty leaf blocks of ``page`` in order; character references are decoded, white space runs are one space."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_link = 0

    def close() -> None:
        nonlocal parts, linked
        text = SPACE.sub(" ", "".join(parts)).strip(" ")
        if text:
            out.append(Block(text, _features(text, stack, linked)))
        parts, linked = [], 0

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = html.unescape(page[at : token.start()])
            parts.append(piece)
            linked += len(piece) * (in_link > 0)
        at = token.end()
        if token[3] is None:
            continue
        name, ends = token[3].lower(), bool(token[2])
        if name in INLINE:
            in_link = max(0, in_link + (-1 if ends else 1)) if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close()
        in_link = 0
        if ends:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in EMPTY:
            while stack and name in CLOSED_BY_NEXT.get(stack[-1][0], ()):
                stack.pop()
            names = " ".join("".join(m) for m in NAMES.findall(token[4])).lower()
            stack.append((name, tuple(re.findall("[a-z]+", names))))
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    close()
    return out


def _features(text: str, stack: list[tuple[str, tuple[str, ...]]], linked: int) -> list[str]:
    """Ancestors' tags and names, the block's own tag, and the look of its text."""
    words = text.count(" ") + 1
    out = {f"in {name}" for name, _ in stack} | {f"named {word}" for _, names in stack for word in names}
    own = stack[-1][0] if stack else "none"
    return [*sorted(out), f"is {own}", f"words {_size(words)}", f"links {min(4, 4 * linked // len(text))}", f"ends {text[-1] in '.!?…\"”»'}", f"commas {_size(text.count(','))}"]
