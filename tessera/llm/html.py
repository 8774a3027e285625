"""Reading the text blocks of web pages."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_TAG = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)(?:((?:[^>"']++|"[^"<]*+"|'[^'<]*+')*+)|([^>]*+))>""", re.DOTALL)
#: What a tag or comment begins with; without an end it hides the rest of the page.
_BEGUN = re.compile(r"<[a-zA-Z/!?]")
_SPACE = re.compile(r"\s+")
#: Elements whose content is not text of the page.
_SILENT = {"script", "style", "title", "template", "textarea", "noscript", "iframe", "svg", "select", "object", "canvas", "math"}
#: Elements that a tag ending in a slash closes at once, unless the slash belongs to an unquoted value.
_FOREIGN = {"svg", "math"}
_SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"']*/$""")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: An open element of the first kind ends where one of these begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass(frozen=True, slots=True)
class Element:
    """A block element; ``number`` counts them in page order, so an element has a greater one than its parent."""

    number: int
    name: str
    attributes: str = ""
    parent: Element | None = field(default=None, repr=False, compare=False)


#: Stands around the whole page.
ROOT = Element(0, "")


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, the innermost element around it and how much of it is links."""

    text: str
    element: Element
    linked: int = 0


def text_blocks(html: str) -> list[Block]:
    """The visible text of a page in order, cut at block elements.

    Character references are decoded and white space is one space. Comments,
    scripts, styles and the like are left out. Unclosed and misplaced tags are
    taken as browsers do: a paragraph ends where the next block begins, and an
    end tag closes what was opened within its element. The time is linear in
    the page's length, however broken its tags are.
    """
    blocks: list[Block] = []
    path = [ROOT]
    opened: Counter[str] = Counter()
    tags_end = html.rfind(">") + 1
    cut_short = _BEGUN.search(html, tags_end)
    html = html[:cut_short.start()] if cut_short else html
    parts: list[str] = []
    linked = links = number = at = 0

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, path[-1], linked))
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        opened.subtract(e.name for e in path[depth:])
        del path[depth:]

    while at < len(html):
        tag = _TAG.search(html, at, tags_end)
        piece = html[at:tag.start() if tag else len(html)]
        if piece:
            parts.append(piece)
            linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                break
            continue
        if name in _SILENT:
            attributes = tag[3] or tag[4] or ""
            closed = name in _FOREIGN and attributes.endswith("/") and not _SLASH_IN_VALUE.search(attributes)
            if not tag[1] and not closed:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at, tags_end)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if tag[1] else 1
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if tag[1]:
            if opened[name] > 0:
                leave(next(i for i in range(len(path) - 1, 0, -1) if path[i].name == name))
            continue
        if path[-1].name == "p" or name in _ENDS.get(path[-1].name, ()):
            leave(len(path) - 1)
        if name not in _VOID:
            number += 1
            opened[name] += 1
            path.append(Element(number, name, (tag[3] or tag[4] or "").lower(), path[-1]))
    close()
    return blocks
