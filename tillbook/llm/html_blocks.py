"""Split an HTML page into text blocks, annotated with content and boilerplate markup hints."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by how they are rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
# Maps a start tag to the open elements that it implicitly closes.
_SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Class name tokens that indicate main content, and modifiers that cause a name to be ignored.
_MAIN_CONTENT_WORDS = frozenset("article content entry main post story".split())
_MODIFIERS = frozenset("category has is no tag with without".split())

_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_MARKUP_START = re.compile(r"<[A-Za-z!?/]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

UNMARKED, MAIN, ARTICLE = range(3)
"""How strongly the markup indicates that a block is main content."""


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the state it inherits from its ancestors."""

    tag: str
    zone: int = UNMARKED
    heading: int = 0
    unseen: bool = False
    in_link: bool = False
    box: "Element | None" = None
    """The nearest block element: itself or an ancestor."""
    container: "Element | None" = None
    """The block element enclosing ``box``."""
    furniture: "Element | None" = None
    """The nearest element marked as boilerplate, such as a menu or ad."""
    titled: "Element | None" = None
    """The outermost element below the body that contains a preceding ``h1``."""
    wraps_article: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    link_density: float
    element: Element

    @property
    def is_furniture(self) -> bool:
        """True inside a boilerplate element, unless that element also wraps the whole article."""
        boilerplate = self.element.furniture
        return boilerplate is not None and not boilerplate.wraps_article


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks of a page in order, tolerating missing and unmatched end tags."""
    parser = _BlockParser()
    # Truncate long character references: eight digits is already an invalid code point, and
    # Python refuses to parse much longer integers.
    parser.feed(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    # As in a browser, an unterminated tag or comment at the end of the page is not text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "a":
            self._close("a")
        elif tag in _BLOCK_TAGS and not self._in_unseen_part():
            self.end_block()
            tags_to_close = ("p", *_SIBLINGS.get(tag, ()))
            while (
                open_block := self._open[-1].box
            ) and open_block.tag in tags_to_close:
                self._close(open_block.tag)
        if tag not in _VOID_TAGS:
            self._open.append(_build_element(tag, dict(attrs), self._open[-1]))
            self._open_tags[tag] += 1
            if tag in ("main", "h1"):
                self._clear_wrappers()

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._in_unseen_part():
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Finish the current block, if it has any text."""
        parts, self._parts = self._parts, []
        if text := " ".join("".join(data for data, _ in parts).split()):
            link_text = " ".join(
                "".join(data for data, source in parts if source.in_link).split()
            )
            element = next(source for data, source in parts if data.strip())
            self.blocks.append(Block(text, len(link_text) / len(text), element))

    def _in_unseen_part(self) -> bool:
        """Return True inside a button, script or similar tag, whose markup does not end a block."""
        return self._open[-1].unseen and any(
            self._open_tags[tag] for tag in _INVISIBLE_TAGS
        )

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace, and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _clear_wrappers(self) -> None:
        """Mark a form or ``sidebar-layout`` around the main content or title as not boilerplate."""
        element = self._open[-1]
        wrapper = element.furniture
        if wrapper is None or wrapper.tag in ("aside", "footer", "nav"):
            return
        if (
            element.tag == "main"
            or element.zone > wrapper.zone
            or wrapper.tag == "form"
        ):
            wrapper.wraps_article = True


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    tokens = _name_words(attributes) if tag not in ("html", "body") else set()
    role = attributes.get("role")
    element = Element(tag, parent.zone, _HEADINGS.get(tag, parent.heading))
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    is_block = tag in _BLOCK_TAGS
    element.box = element if is_block else parent.box
    element.container = parent.box if is_block else parent.container

    is_page_header = (tag == "header" or "header" in tokens) and parent.zone == UNMARKED
    has_boilerplate_hint = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or tokens & _BOILERPLATE_WORDS
    )
    # Inside a paragraph or code block, a class such as "comment" is only inline styling.
    is_inline_styling = (
        not is_block and parent.box is not None and parent.box.tag in ("p", "pre")
    )
    is_boilerplate = (is_page_header or has_boilerplate_hint) and not is_inline_styling
    element.furniture = element if is_boilerplate else parent.furniture

    if tag == "article" or attributes.get("itemprop") == "articleBody":
        element.zone = ARTICLE
    elif not is_boilerplate and (
        tag == "main" or role == "main" or tokens & _MAIN_CONTENT_WORDS
    ):
        element.zone = max(MAIN, parent.zone)
    if tag == "h1" and parent.tag not in ("", "html", "body"):
        parent.titled = parent.titled or parent
    element.titled = parent.titled
    element.unseen = parent.unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
    return element


def _name_words(attributes: dict[str, str | None]) -> set[str]:
    tokens = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _MODIFIERS.isdisjoint(words):
            tokens.update(words)
    return tokens


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    )
