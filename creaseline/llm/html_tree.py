"""Parse possibly malformed HTML into an element tree and its text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in the text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
CONTAINER_TAGS = frozenset(
    """html body main article section div center blockquote figure details ul ol dl table thead
    tbody tfoot tr td th header hgroup footer nav aside menu dialog form fieldset""".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to (open tags it implicitly closes, scope tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Python raises when parsing an integer with thousands of digits, which is not a valid code point anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its counts cover only its own blocks until they are aggregated up the tree.

    `size` is the length of its visible text before name-based boilerplate filtering.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose_chars: int = 0
    points: float = 0.0
    size: int = 0
    trust: float = 1.0
    has_landmark: bool = False
    has_article: bool = False
    doubted: bool = False
    dropped: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


@dataclass(slots=True)
class TextBlock:
    """Text between two block boundaries, as runs of (text, innermost element, is in a link)."""

    holder: Element
    runs: list[tuple[str, Element, bool]]


class ParsedPage(HTMLParser):
    """A parsed page. `elements` and `blocks` are in document order, so parents precede children."""

    def __init__(self, html: str):
        super().__init__()
        root = Element("body", {}, None)
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._holders = [root]
        self._open_depths = defaultdict(list)
        self._runs, self._after_break = [], False
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html))
        self.close()
        self._end_block()

    def updatepos(self, start: int, end: int) -> int:
        """Skip the base parser's line number tracking, which is unused here."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base parser raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            element = Element(tag, dict(attributes), self._open[-1])
            self.elements.append(element)
            self._open.append(element)
            self._open_depths[tag].append(len(self._open))
            if tag in _BLOCK_TAGS:
                self._holders.append(element)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_depths.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_depths[closed_tag].pop()
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                self._holders.pop()

    def handle_data(self, text: str) -> None:
        if not text.isspace():
            self._after_break = False
        elif not self._runs:
            return
        self._runs.append((text, self._open[-1], bool(self._open_depths.get("a"))))

    def _end_implied(self, tags: set[str], scope_tags: set[str]) -> None:
        if any(map(self._open_depths.get, tags)):
            innermost_tag = max(
                tags | scope_tags, key=lambda tag: self._open_depths[tag][-1:]
            )
            if innermost_tag in tags:
                self.handle_endtag(innermost_tag)

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(TextBlock(self._holders[-1], self._runs))
            self._runs = []
