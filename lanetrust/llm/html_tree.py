"""A tolerant reading of HTML into hashed elements and runs of text, for use inside tasks.

Nothing here recurses or looks back, so time is linear in the page however it is nested or broken.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_digest

# Element names by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q ruby"
    " s samp small span strike strong sub sup svg time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be left out, by the start tags that end them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TOKEN = re.compile(
    rf"""
      ((?:[^<]++|<(?![a-z!/?]))++)
    | <({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <[^>]*+>?
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{8})\d+|&#0+(?=\d)")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    markup: str
    """The attributes as they were written."""
    parent: "Element | None"
    first: int
    last: int = 0
    """With ``first``, the half-open range of the page's runs that lie inside."""
    subtree: int = 0
    """A hash of the tag names and words inside. Attributes and white space do not count."""
    pattern: int = 0
    """A looser hash, for menus and stock lines whose details change from page to page.

    It covers the parent's tag, the distinct patterns inside, and two words of each text outside
    links.
    """
    content: list[bytes] = field(default_factory=list)
    outline: dict[bytes, None] = field(default_factory=dict)

    @property
    def attributes(self) -> dict[str, str]:
        found = _ATTRIBUTE.findall(self.markup)
        return {name.lower(): "".join(value) for name, *value in reversed(found)}

    @property
    def kind(self) -> tuple:
        """What siblings that are marked up alike have in common."""
        return self.parent, self.tag, self.markup


class Page:
    """``elements`` in the order of their start tags, after a root that holds all of them.

    ``runs`` has the decoded text between tags, and None wherever a block begins or ends. Two line
    breaks in a row end a block too; one alone is white space. Scripts, styles, the title and
    comments are left out.
    """

    def __init__(self, html: str):
        self.root = Element("", "", None, 0)
        self.elements = [self.root]
        self.runs: list[str | None] = []
        self._current, self._blocks, self._open = self.root, [self.root], Counter()
        self._after_break = False
        for text, _, closing, tag, markup in _TOKEN.findall(html):
            if text:
                self._text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), markup)
        while self._current:
            self._close()

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        words = " ".join(split := text.split())
        if words:
            self._current.content.append(words.encode())
            if not self._open["a"]:
                self._current.outline[" ".join(split[:2]).encode()] = None
            self._after_break = False
        before, after = (" " * edge.isspace() for edge in (text[:1], text[-1:]))
        self.runs.append(f"{before}{words}{after}")

    def _start(self, tag: str, markup: str) -> None:
        if tag == "br":
            self.runs.append(None if self._after_break else " ")
            self._after_break = True
        elif tag not in INLINE_TAGS:
            while (
                block := self._blocks[-1].tag
            ) == "p" or tag in IMPLICITLY_CLOSED_BY.get(block, ()):
                self._end(block)
            self.runs.append(None)
        if tag not in VOID_TAGS and not (
            markup == "/" or markup.endswith((" /", '"/', "'/"))
        ):
            self._current = Element(tag, markup, self._current, len(self.runs))
            self.elements.append(self._current)
            self._open[tag] += 1
            if tag not in INLINE_TAGS:
                self._blocks.append(self._current)

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "p":
            self.runs.append(None)

    def _close(self) -> Element:
        element, self._current = self._current, self._current.parent
        digest = xxh3_64_digest(b"\0".join([element.tag.encode(), *element.content]))
        element.subtree, element.last = int.from_bytes(digest, signed=True), len(
            self.runs
        )
        place = f"{self._current and self._current.tag}>{element.tag}".encode()
        pattern = xxh3_64_digest(b"\0".join([place, *element.outline]))
        element.pattern = int.from_bytes(pattern, signed=True)
        element.content.clear()
        element.outline.clear()
        self._open[element.tag] -= 1
        if self._current:
            self._current.content.append(digest)
            self._current.outline[pattern] = None
        if element is self._blocks[-1]:
            self._blocks.pop()
            self.runs.append(None)
        return element
