"""Parse HTML into text blocks, dropping elements that the markup identifies as non-content."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
_NON_CONTENT_TAGS = set(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template textarea
    title video""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# ARIA roles and class/id keywords that sites use for boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
# Words indicating that a class describes layout or topic rather than boilerplate, as in "has-sidebar" or "tag-social".
_MODIFIER_WORDS = set(
    "and category closed enabled free has layout no open tag with without".split()
)

# Python refuses to parse integers with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_LINK_SHARE = 0.5
_MIN_ARTICLE_SHARE = 0.25
_MIN_HEADLINE_SHARE = 0.5


class Page(NamedTuple):
    """A page's candidate main text ``blocks``. ``declared`` is true if they come from an ``<article>`` element."""

    blocks: list[str]
    declared: bool


class _Element(NamedTuple):
    """An open element and its inherited state, including its innermost ``block`` tag and ``article`` id (0 if none)."""

    tag: str = ""
    block: str = ""
    article: int = 0
    chrome: bool = False
    in_form: bool = False
    in_main: bool = False
    in_link: bool = False


class _Block(NamedTuple):
    """A text block. ``place`` is the element it ended in; ``common`` counts ancestors shared with the previous one."""

    text: str
    link_share: float
    place: _Element
    common: int


def parse_page(html: str) -> Page:
    """Extract a page's text blocks, decoding character references and collapsing whitespace.

    Blocks come from the first available of: a plausible article element, the main element, the container around the
    headline, or the whole page.
    """
    blocks = _BlockParser().parse(html)
    article_lengths = Counter()
    articles_with_headline = set()
    for block in blocks:
        article_lengths[block.place.article] += len(block.text)
        if block.place.block == "h1":
            articles_with_headline.add(block.place.article)
    article = max(
        filter(None, article_lengths),
        key=lambda article_id: (
            article_id in articles_with_headline,
            article_lengths[article_id],
        ),
        default=0,
    )
    if article and (
        article in articles_with_headline
        or article_lengths[article] >= _MIN_ARTICLE_SHARE * article_lengths.total()
    ):
        content_blocks = (block for block in blocks if block.place.article == article)
        return Page(
            [
                block.text
                for block in content_blocks
                if block.link_share < 1 or block.place.block != "li"
            ],
            True,
        )
    content_blocks = [
        block for block in blocks if block.place.in_main
    ] or _select_headline_blocks(blocks)
    return Page([block.text for block in content_blocks if _is_prose(block)], False)


def _is_prose(block: _Block) -> bool:
    return block.link_share <= _MAX_LINK_SHARE or block.place.block == "h1"


def _select_headline_blocks(blocks: list[_Block]) -> list[_Block]:
    """Return the blocks of the smallest element that contains the page's only headline and most of its prose."""
    headline_indices = [
        index for index, block in enumerate(blocks) if block.place.block == "h1"
    ]
    if len(headline_indices) != 1:
        return blocks
    prose_offsets = [
        0,
        *accumulate(len(block.text) * _is_prose(block) for block in blocks),
    ]
    boundary_depths = [0, *(block.common for block in blocks[1:]), 0]
    start = headline_indices[0]
    stop = headline_indices[0] + 1
    while depth := max(boundary_depths[start], boundary_depths[stop]):
        while boundary_depths[start] >= depth:
            start -= 1
        while boundary_depths[stop] >= depth:
            stop += 1
        if (
            prose_offsets[stop] - prose_offsets[start]
            > _MIN_HEADLINE_SHARE * prose_offsets[-1]
        ):
            break
    return blocks[start:stop]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._common = 1
        self._blocks: list[_Block] = []

    def parse(self, html: str) -> list[_Block]:
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
        # If the page is truncated inside a tag or comment, do not flush the remaining markup as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()
        return self._blocks

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may fail on it."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self.handle_endtag(self._open[-1].block)
        if tag not in _VOID_TAGS:
            self._open.append(self._child(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._common = min(self._common, len(self._open))
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.chrome and not element.in_form:
            self._pieces.append(data)
            if element.in_link:
                self._link_length += len(data)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    _Block(
                        text,
                        self._link_length / len(text),
                        self._open[-1],
                        self._common,
                    )
                )
                self._common = len(self._open)
            self._pieces, self._link_length = [], 0

    def _child(
        self, parent: _Element, tag: str, attributes: dict[str, str | None]
    ) -> _Element:
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = tag == "article"
        # Treat a nested article as a user comment.
        is_boilerplate = (is_article and parent.article > 0) or _is_boilerplate_element(
            tag, attributes, parent.article or parent.in_main
        )
        return _Element(
            tag=tag,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            article=parent.article or (len(self._blocks) + 1 if is_article else 0),
            chrome=not is_main and (parent.chrome or is_boilerplate),
            in_form=not (is_main or is_article) and (parent.in_form or tag == "form"),
            in_main=parent.in_main or is_main,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
        )


def _is_boilerplate_element(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> bool:
    """Return whether an element is boilerplate. Headers count as boilerplate unless they are inside the content."""
    if tag in _NON_CONTENT_TAGS or (tag == "header" and not in_content):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if (
            words & _BOILERPLATE_WORDS or ("header" in words and not in_content)
        ) and not words & _MODIFIER_WORDS:
            return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
