"""Read an HTML page into a tree of its block elements.

Browsers accept unclosed and misplaced tags, so this reader does too: a block
closes an open paragraph, list items and table cells close their
predecessors, and end tags without a start are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Comments, declarations and tags, read as browsers do: a quote opens a value only after "=",
# and what is still open at the end of the page is dropped.
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)
     ((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""", re.S | re.X)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strong sub sup time tt u var wbr br picture source svg path ruby rt rp object noscript "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                   "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none "
                   "semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An annotation repeats a formula as source code.
HIDDEN = frozenset("head script style template title iframe svg select textarea annotation annotation-xml".split())
RAW = frozenset("script style title textarea iframe template".split())
# An opening tag closes open elements of these names, up to the limit named with them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
PARAGRAPH_LIMITS = frozenset({"table", "td", "th", "button", "object", "body"})


@dataclass
class Node:
    """A block element: its parent's index, tag, class, id and role, and how much text it holds."""

    parent: int
    tag: str
    names: str
    attributes: str
    text: int = 0
    linked: int = 0
    stops: int = 0


@dataclass
class Page:
    """Block elements, parents first, and the text blocks with the element that holds each."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Parse a page; text of scripts, styles and other hidden elements is left out."""
    page = Page([Node(-1, "html", "", "")])
    open_tags: list[tuple[str, int]] = [("html", 0)]
    depths: dict[str, list[int]] = {}  # where in open_tags each tag is open
    hidden = links = 0
    pending: list[str] = []

    def flush() -> None:
        if pending:
            text = " ".join(unescape("".join(pending)).split())
            pending.clear()
            if text:
                page.blocks.append((open_tags[-1][1], text))

    def close(depth: int) -> None:
        nonlocal hidden, links
        if any(tag not in INLINE for tag, _ in open_tags[depth:]):
            flush()
        for tag, _ in open_tags[depth:]:
            hidden -= tag in HIDDEN
            links -= tag == "a"
            depths[tag].pop()
        del open_tags[depth:]

    def innermost(names, limits=frozenset()) -> int:
        found = max((depths[tag][-1] for tag in names if depths.get(tag)), default=0)
        return found if all(depths[tag][-1] < found for tag in limits if depths.get(tag)) else 0

    def add_text(text: str) -> None:
        if text and not hidden:
            pending.append(text)
            node = page.nodes[open_tags[-1][1]]
            size = len(text)
            node.text += size
            node.linked += size if links else 0
            node.stops += text.count(". ") + text.endswith(".")

    at = 0
    while True:
        token = TOKEN.search(html, at)
        if not token:
            add_text(html[at:])
            break
        add_text(html[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            depth = innermost({tag})
            if depth:
                close(depth)
            continue
        if tag in ("html", "body") and len(open_tags) > 1 and tag != "body":
            continue
        if tag == "br":
            add_text(" ")
        if tag not in INLINE:
            depth = innermost({"p"}, PARAGRAPH_LIMITS)
            if depth:
                close(depth)
            if tag in CLOSES:
                depth = innermost(*CLOSES[tag])
                if depth:
                    close(depth)
            if tag == "body":
                depth = innermost({"head"})
                if depth:
                    close(depth)
            flush()
        if tag in VOID:
            continue
        node = open_tags[-1][1]
        if tag not in INLINE and not hidden and tag not in HIDDEN:
            names = " ".join(m.strip("\"'") for m in NAMED.findall(token[3])).lower() if token[3] else ""
            page.nodes.append(Node(node, tag, names, token[3]))
            node = len(page.nodes) - 1
        if token[3].endswith("/") and tag in ("svg", "path"):
            continue
        depths.setdefault(tag, []).append(len(open_tags))
        open_tags.append((tag, node))
        hidden += tag in HIDDEN
        links += tag == "a"
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            if not end:
                break
    flush()
    return page
