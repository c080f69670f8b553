"""A small CSS selector matcher over a parsed page, used inside the page pass.

Supports what the extraction rules need: type selectors, `.class`, `#id`,
attribute tests (`[a]`, `[a='v']`, `[a^='v']`, `[a*='v']`, `[a$='v']`) and the
descendant combinator. Pages are parsed with the standard library's
`html.parser`; unclosed tags are closed at their parent's end tag or at the end
of the page, script and style content is not text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"})
RAW_TEXT_TAGS = frozenset({"script", "style"})

# Numeric references with this many digits name no character; browsers show U+FFFD for them.
_ENDLESS_REFERENCE = re.compile(r"&#[0-9]{1000,};?")

_ATTR = re.compile(r"""\[\s*([^\s~|^$*!=\]]+)\s*(?:([\^$*]?=)\s*(?:'([^']*)'|"([^"]*)"|([^\]\s]*))\s*)?\]""")
_TOKEN = re.compile(r"""(?:\[[^\]]*\]|[^\s\[])+""")


@dataclass(frozen=True)
class Compound:
    tag: str | None
    classes: tuple[str, ...]
    attrs: tuple[tuple[str, str | None, str | None], ...]


def parse_selector(selector: str) -> tuple[Compound, ...]:
    """Parse a descendant-combinator selector into compounds, outermost first."""
    out = []
    for token in _TOKEN.findall(selector):
        m = re.match(r"^([a-zA-Z][\w-]*|\*)?", token)
        tag = m.group(1) if m and m.group(1) not in (None, "*") else None
        rest = token[m.end():] if m else token
        classes, attrs = [], []
        i = 0
        while i < len(rest):
            ch = rest[i]
            if ch in ".#":
                j = i + 1
                while j < len(rest) and rest[j] not in ".#[":
                    j += 1
                name = rest[i + 1:j]
                if ch == ".":
                    classes.append(name)
                else:
                    attrs.append(("id", "=", name))
                i = j
            elif ch == "[":
                am = _ATTR.match(rest, i)
                if not am:
                    raise ValueError(f"bad attribute test in selector {selector!r}")
                value = next((v for v in am.group(3, 4, 5) if v is not None), None)
                attrs.append((am.group(1).lower(), am.group(2), value))
                i = am.end()
            else:
                raise ValueError(f"unsupported selector syntax {selector!r}")
        out.append(Compound(tag.lower() if tag else None, tuple(classes), tuple(attrs)))
    if not out:
        raise ValueError("empty selector")
    return tuple(out)


class PageTree(HTMLParser):
    """Flat document-order arrays of tags, attributes, parents and text spans."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.attrs: list[dict[str, str]] = []
        self.parent: list[int] = []
        self.start: list[int] = []
        self.end: list[int] = []
        self.chunks: list[str] = []
        self._stack: list[int] = []
        self._open: Counter[str] = Counter()
        self._above: dict[Compound, dict[int, int]] = {}
        self.feed(_ENDLESS_REFERENCE.sub("\ufffd", html))
        self.close()
        n = len(self.chunks)
        for j in self._stack:
            self.end[j] = n
        self._stack = []
        self._classes = [tuple(a.get("class", "").split()) for a in self.attrs]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """`<![...]>` sections, known or not, are comments up to the next `>`."""
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag, attrs):
        i = len(self.tags)
        d: dict[str, str] = {}
        for k, v in attrs:
            d.setdefault(k, v if v is not None else "")
        self.tags.append(tag)
        self.attrs.append(d)
        self.parent.append(self._stack[-1] if self._stack else -1)
        self.start.append(len(self.chunks))
        self.end.append(len(self.chunks))
        if tag not in VOID_TAGS:
            self._stack.append(i)
            self._open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self._stack and self._stack[-1] == len(self.tags) - 1:
            self._stack.pop()
            self._open[tag] -= 1

    def handle_endtag(self, tag):
        if not self._open[tag]:
            return
        n = len(self.chunks)
        while self._stack:
            j = self._stack.pop()
            self.end[j] = n
            self._open[self.tags[j]] -= 1
            if self.tags[j] == tag:
                break

    def handle_data(self, data):
        if self._stack and self.tags[self._stack[-1]] in RAW_TEXT_TAGS:
            return
        self.chunks.append(data)

    def text(self, i: int) -> str:
        """Rendered-like text: tags removed, entities decoded, white space collapsed."""
        return " ".join("".join(self.chunks[self.start[i]:self.end[i]]).split())

    def matches(self, i: int, c: Compound) -> bool:
        if c.tag is not None and self.tags[i] != c.tag:
            return False
        if c.classes:
            have = self._classes[i]
            if not all(k in have for k in c.classes):
                return False
        a = self.attrs[i]
        for name, op, value in c.attrs:
            v = a.get(name)
            if v is None:
                return False
            if op == "=" and v != value:
                return False
            if op == "^=" and not (value and v.startswith(value)):
                return False
            if op == "*=" and not (value and value in v):
                return False
            if op == "$=" and not (value and v.endswith(value)):
                return False
        return True

    def above(self, i: int, c: Compound) -> int:
        """The nearest ancestor of node i that matches, or -1. Nodes passed on the way keep
        the answer, so deep pages are climbed only once."""
        known, passed, found = self._above.setdefault(c, {}), [], None
        while found is None:
            found = known.get(i)
            if found is None:
                passed.append(i)
                i = self.parent[i]
                found = i if i < 0 or self.matches(i, c) else None
        known.update(dict.fromkeys(passed, found))
        return found

    def match_chain(self, i: int, chain: tuple[Compound, ...]) -> int | None:
        """Match node i against the selector; returns the node matched by the first
        compound (i itself for a one-part selector), or None."""
        if not self.matches(i, chain[-1]):
            return None
        node = i
        for c in reversed(chain[:-1]):
            node = self.above(node, c)
            if node < 0:
                return None
        return node

    def nearest_ancestor(self, i: int, chain: tuple[Compound, ...]) -> int | None:
        node = self.parent[i]
        while node >= 0:
            if self.match_chain(node, chain) is not None:
                return node
            node = self.parent[node]
        return None
