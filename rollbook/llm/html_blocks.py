"""Segment HTML into text blocks and identify content and boilerplate regions from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

ARTICLE = "article"
MAIN = "main"
CONTENT = "content"
HEADLINED = "headlined"
FURNITURE, HIDDEN = "furniture", "hidden"

# HTML tags grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}

# Tags, ARIA roles and class or ID keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Classes such as "has-sidebar" or "tag-social" describe a layout or a topic, not the element.
_MODIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """Text between two block boundaries, with its element's tag and the index of the parent block element."""

    text: str
    link_density: float
    tag: str
    parent: int


class Region(NamedTuple):
    """The range of blocks in an element that is marked as content or boilerplate, or that contains an ``h1``."""

    role: str
    blocks: range


class _Element(NamedTuple):
    tag: str
    number: int
    role: str | None
    first_block: int


def parse_page(html: str) -> tuple[list[Block], list[Region]]:
    """Return the page's visible blocks in document order and its regions, innermost first. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(_sanitize_html(html))
    parser.close()
    return parser.blocks, parser.regions


def _sanitize_html(html: str) -> str:
    """Remove or replace constructs that browsers tolerate but that make the parser stall or raise.

    These are a truncated tag at the end of the page, overlong character references, and marked sections.
    """
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _OVERLONG_CHAR_REF.sub("\ufffd", html).replace("<![", "<!_[")


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> str | None:
    if tag in ("html", "body"):
        return None
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style") or "")
    ):
        return HIDDEN
    if "main" in (tag, attributes.get("role")):
        return MAIN
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS | {
        attributes.get("role")
    } & _BOILERPLATE_ROLES
    words = (
        set()
        if tag in HEADINGS
        else _tokenize_names(
            f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        )
    )
    # An article's own header contains its headline, so it is not boilerplate.
    if (boilerplate_markers | words & _BOILERPLATE_WORDS) - (
        {"header"} if in_article or words & _ARTICLE_WORDS else set()
    ):
        return FURNITURE
    if "article" in (tag, attributes.get("role")):
        return ARTICLE
    return (
        CONTENT if tag in ("div", "section", "td") and words & _CONTENT_WORDS else None
    )


def _tokenize_names(names: str) -> set[str]:
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    )
    return set().union(*(words for words in word_sets if not words & _MODIFIERS))


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._open: list[_Element] = []
        self._open_blocks = [_Element("html", 0, None, 0)] * 2
        self._open_tags = Counter()
        self._open_roles = Counter()
        self._elements = 0
        self._last_headline = -1
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].tag, ()):
            self.handle_endtag(self._open_blocks[-1].tag)
        # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        self._elements += 1
        role = _classify_element(
            tag, dict(attrs), self._open_roles[ARTICLE] + self._open_roles[MAIN] > 0
        )
        element = _Element(tag, self._elements, role, len(self.blocks))
        self._open.append(element)
        self._open_tags[tag] += 1
        self._open_roles[role] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag):
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            self._close_element()

    def handle_data(self, data):
        if self._open_roles[HIDDEN]:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        # Count inline boilerplate as link text, so a block is rejected only if it has a high proportion of it.
        is_inline_boilerplate = (
            self._open
            and self._open[-1].role == FURNITURE
            and self._open[-1].tag not in _BLOCK_TAGS
        )
        if self._open_tags["a"] or is_inline_boilerplate:
            self._link_chars += len("".join(data.split()))

    def close(self):
        super().close()
        while self._open:
            self._close_element()
        self._end_block()

    def _close_element(self) -> None:
        element = self._open.pop()
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
        self._open_tags[element.tag] -= 1
        self._open_roles[element.role] -= 1
        span = range(element.first_block, len(self.blocks))
        if span and element.role not in (None, HIDDEN):
            self.regions.append(Region(element.role, span))
        if self._last_headline in span and element.tag in ("div", "td"):
            self.regions.append(Region(HEADLINED, span))

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            parent, element = self._open_blocks[-2:]
            self._last_headline = (
                len(self.blocks) if element.tag == "h1" else self._last_headline
            )
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / (len(text) - len(words) + 1),
                    element.tag,
                    parent.number,
                )
            )
        self._pieces, self._link_chars = [], 0
