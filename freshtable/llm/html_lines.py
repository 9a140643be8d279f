"""Strip HTML markup, producing one line per text block.

Blank lines are inserted where a layout box opens or closes, so the distance between two lines
indicates how closely they are related. Elements whose tag or attributes mark them as boilerplate
are dropped. Malformed markup never raises, and runtime is linear in the length of the page.
"""

import re
from collections import Counter
from collections.abc import Set
from html import unescape
from typing import NamedTuple

# Elements whose content is not markup, and elements that have no content.
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Text blocks, layout containers, and elements that are not article content.
_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr"
    " li ol p pre summary td th tr ul".split()
)
_LAYOUT_TAGS = frozenset("article body center div main section table".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_LINE_BREAK_TAGS = _BLOCK_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
# Elements whose end tag may be omitted before a sibling with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
# Elements that can wrap a whole page, even when marked as boilerplate.
_WRAPPER_TAGS = frozenset("article center div form section table td tr".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Number of blank lines inserted at each box boundary and each article boundary.
_BOX_GAP, _ARTICLE_GAP = 2, 6


class Line(NamedTuple):
    text: str = ""
    link_chars: int = 0
    in_article: bool = False
    is_headline: bool = False
    # Tag of the innermost block or box enclosing the text.
    tag: str = ""


class Box(NamedTuple):
    """A layout element and the half-open range of lines that its text spans."""

    tag: str
    start: int
    end: int


class _Element(NamedTuple):
    """An open element, including state inherited from its ancestors."""

    tag: str = ""
    hidden: bool = False
    in_article: bool = False
    position: int = -1
    block: str = ""
    texts_before: int = 0


class StrippedPage(NamedTuple):
    """The text lines and layout of a parsed page.

    ``boxes`` lists the boxes that contain text in closing order, ending with the page itself.
    ``wrappers`` holds the positions of hidden containers enclosing the last ``main`` or ``h1``.
    """

    lines: list[Line]
    boxes: list[Box]
    wrappers: Set[int]


def strip_markup(html: str, spared: Set[int] = frozenset()) -> StrippedPage:
    """Parse a page into lines. Elements at ``spared`` positions are not treated as boilerplate."""
    parser, position = _PageParser(spared), 0
    while match := _MARKUP.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = (part.lower() for part in match.groups(""))
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.open(tag, attributes, position)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self, spared: Set[int]):
        self.lines: list[Line] = []
        self._text_lines: list[int] = []
        self._boxes: list[Box] = []
        self._spared = spared
        # Position of the last main or h1, and its ancestors that have since closed.
        self._landmark = -1
        self._closed_around: list[_Element] = []
        self._stack = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].hidden:
            self._parts.append(unescape(_OVERLONG_REFERENCE.sub("�", raw_text)))
            if self._open_tags["a"]:
                self._link_chars += len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _LINE_BREAK_TAGS and tag != "br":
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        parent = self._stack[-1]
        hidden = parent.hidden or (
            position not in self._spared
            and _is_boilerplate(tag, attributes, parent.in_article)
        )
        in_article = parent.in_article or tag == "article"
        if tag in ("main", "h1"):
            self._landmark, self._closed_around = position, []
        self._mark_edge(_Element(tag, hidden, in_article))
        is_self_closing = (
            attributes.endswith("/") and tag not in _LAYOUT_TAGS and tag != "a"
        )
        if not (tag in _VOID_TAGS or is_self_closing):
            block = tag if tag in _LINE_BREAK_TAGS else parent.block
            texts_before = len(self._text_lines)
            self._stack.append(
                _Element(tag, hidden, in_article, position, block, texts_before)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, and any unclosed descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            self._mark_edge(self._stack[-1])
            self._end_box(self._stack[-1])
            if self._stack[-1].position < self._landmark:
                self._closed_around.append(self._stack[-1])
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def finish(self) -> StrippedPage:
        self.end_line()
        for element in [*reversed(self._stack), _Element("body")]:
            self._end_box(element)
        candidates = (
            elem
            for elem in self._closed_around + self._stack
            if elem.tag in _WRAPPER_TAGS
        )
        wrappers = {
            elem.position
            for elem in candidates
            if elem.hidden and elem.position < self._landmark
        }
        return StrippedPage(self.lines, self._boxes, wrappers)

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            is_headline = self._open_tags["h1"] > 0
            self._text_lines.append(len(self.lines))
            self.lines.append(
                Line(
                    text,
                    self._link_chars,
                    element.in_article,
                    is_headline,
                    element.block,
                )
            )
        self._parts, self._link_chars = [], 0

    def _end_box(self, element: _Element) -> None:
        if element.tag in _LAYOUT_TAGS and element.texts_before < len(self._text_lines):
            first = self._text_lines[element.texts_before]
            last = self._text_lines[-1]
            self._boxes.append(Box(element.tag, first, last + 1))

    def _mark_edge(self, element: _Element) -> None:
        tag, hidden, in_article = element[:3]
        if tag in _LINE_BREAK_TAGS:
            self.end_line()
        if tag == "article" and not hidden:
            self.lines += [Line()] * _ARTICLE_GAP
        elif tag in _LAYOUT_TAGS and not (hidden or in_article):
            self.lines += [Line()] * _BOX_GAP


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Check for boilerplate. An article's header is exempt because it contains the headline."""
    exempt = {"header"} if in_article else set()
    if tag in _WIDGET_TAGS or tag in _BOILERPLATE_TAGS and tag not in exempt:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    attrs = {name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    # A label such as "has-sidebar" or "tag-social" describes the page, not the element.
    element_labels = [
        label
        for label in labels
        if not re.match("(category|has|no|tag|with)[-_]", label)
    ]
    return bool(
        _BOILERPLATE_NAMES.intersection(re.findall("[a-z]+", " ".join(element_labels)))
        - exempt
    )
