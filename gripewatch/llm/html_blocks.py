"""Segment an HTML page into text blocks in linear time, even if the markup is malformed."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# HTML elements grouped by how they affect text flow.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NO_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in role, class and id attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_DESCRIPTOR_PREFIX = re.compile(r"(?:category|has|no|tag|with)[-_]")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post)[-_]*header", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the block indices from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    furniture: frozenset[str]
    first: int
    parent: "Element | None"
    end: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. `shared_depth` counts the ancestors shared with the previous block."""

    text: str
    n_links: int
    link_density: float
    element: Element
    shared_depth: int


@dataclass
class Page:
    """The text blocks and block-level elements of a page, both in document order."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse a page's visible text into blocks, decoding character references and collapsing whitespace."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(markup, position):
        parser.text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = (
                position
                if raw_attributes.endswith("/")
                else _RAW_TEXT_ENDS[tag].search(markup, position).start()
            )
        elif tag:
            parser.start_tag(tag, raw_attributes)
    parser.text(markup[position:])
    parser.close_from(0)
    return parser.page


@dataclass(slots=True)
class _OpenTag:
    """An open tag, with its nearest block-level `element` (itself or an ancestor) and that element's `depth`."""

    tag: str
    element: Element
    depth: int
    hidden: bool


class _PageParser:
    def __init__(self) -> None:
        self.page = Page(elements=[Element("body", frozenset(), 0, None)])
        self._open = [_OpenTag("", self.page.elements[0], 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._pieces: list[str] = []
        self._n_links = self._linked_characters = self._shared_depth = 0
        self._in_link = False

    def text(self, fragment: str) -> None:
        if fragment and not self._open[-1].hidden:
            fragment = (
                html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", fragment))
                if "&" in fragment
                else fragment
            )
            self._pieces.append(fragment)
            if self._in_link and self._depths["a"]:
                self._linked_characters += len("".join(fragment.split()))

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].element.tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self.close_from(self._open[-1].depth)
        elif tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (tag in _NO_TEXT_TAGS and raw_attributes.endswith("/")):
            return

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        boilerplate_markers = _find_boilerplate_markers(tag, attributes)
        parent = self._open[-1]
        hidden = (
            parent.hidden
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        self._depths[tag].append(len(self._open))
        if tag in _BLOCK_TAGS:
            role = attributes.get("role")
            semantic_tag = role if role in ("article", "main") else tag
            self.page.elements.append(
                Element(
                    semantic_tag,
                    boilerplate_markers,
                    len(self.page.blocks),
                    parent.element,
                )
            )
            self._open.append(
                _OpenTag(tag, self.page.elements[-1], len(self._open), hidden)
            )
        else:
            # Syntax highlighting uses classes such as "comment" that do not indicate boilerplate.
            in_code = self._depths["pre"] or self._depths["code"]
            hidden = (
                hidden
                or tag in _NO_TEXT_TAGS
                or (bool(boilerplate_markers - {"header"}) and not in_code)
            )
            self._open.append(_OpenTag(tag, parent.element, parent.depth, hidden))
            if tag == "a":
                self._in_link = "href" in attributes
                self._n_links += self._in_link

    def end_tag(self, tag: str) -> None:
        """Close the tag and its open descendants. An inline tag cannot close a block-level one."""
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
        if (depths := self._depths[tag]) and (
            tag in _BLOCK_TAGS or depths[-1] > self._open[-1].depth
        ):
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].depth == len(self._open) - 1:
                self._end_block()
                self._open[-1].element.end = len(self.page.blocks)
                self._shared_depth = min(
                    self._shared_depth,
                    self._open[-2].depth if len(self._open) > 1 else 0,
                )
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            current_tag = self._open[-1]
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self.page.blocks.append(
                Block(
                    text,
                    self._n_links,
                    link_density,
                    current_tag.element,
                    self._shared_depth,
                )
            )
            self._shared_depth = current_tag.depth
        self._pieces, self._n_links, self._linked_characters = [], 0, 0


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the boilerplate markers in an element's tag, classes, role and id."""
    class_names = [
        name
        for name in attributes.get("class", "").split()
        if not _CONTENT_DESCRIPTOR_PREFIX.match(name)
    ]
    words = _NAME_WORD.findall(" ".join([*class_names, attributes.get("role", "")]))
    id_words = _NAME_WORD.findall(attributes.get("id", ""))
    # Ignore heading ids and long ids, which tend to be title slugs.
    if len(id_words) <= 2 and tag not in HEADINGS:
        words += id_words
    markers = _BOILERPLATE_WORDS.intersection(
        map(str.lower, words)
    ) | _BOILERPLATE_TAGS.intersection([tag])
    return (
        markers - {"header"}
        if any(map(_ARTICLE_HEADER.match, class_names))
        else markers
    )
