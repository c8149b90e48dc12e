"""Parse an HTML page into text blocks and compute the features used to classify them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Every alternative can also terminate at the end of the input, so malformed markup never causes backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Block-level elements, void elements, and elements whose content is not body text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements that are implicitly closed by the next sibling with the same tag.
_SIBLING_TAGS = frozenset("dd dt li td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_MAIN_REGION, _ARTICLE = 1, 2
_LARGE_SHARE = 1 / 3


class BlockFeatures(NamedTuple):
    """Word counts and link densities of a block and its neighbours, plus hints from its enclosing elements.

    `placement` is 1 if the hints put the block inside the main content, -1 if outside it, and 0 if unknown. Features of
    the container (the smallest enclosing element with another block) apply only when it is 0. `container_share` is the
    container's non-link word count relative to the largest container's, and `near_title` is true if the container holds
    the page title or the block after it.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    placement: int
    container_share: float
    near_title: bool
    in_header: bool
    is_heading: bool


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    hidden: bool = False
    link: bool = False
    code: bool = False
    header: bool = False
    furniture: bool = False
    main_rank: int = 0
    # These fields describe the element's whole subtree and are finalized after the page is parsed.
    blocks: int = 0
    plain_words: float = 0
    titled: bool = False
    container: _Element | None = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_text_blocks(page: str) -> list[tuple[str, BlockFeatures]]:
    """Return the visible blocks and their features in page order, with entities decoded and whitespace collapsed."""
    blocks = _BlockParser().flatten(page)
    candidates = [block for block in blocks if not block.element.furniture]
    container_words: Counter[_Element | None] = Counter()
    for block in candidates:
        container_words[block.element.container] += block.plain_words
    max_container_words = max([1, *container_words.values()])
    main_rank = _get_main_content_rank(candidates)
    title_index = max(
        (i for i, block in enumerate(candidates) if block.element.tag == "h1"),
        default=len(candidates),
    )
    title_containers = {
        block.element.container for block in candidates[title_index : title_index + 2]
    }

    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    results = []
    for (text, _, _, element), previous, current, following in zip(
        blocks, stats, stats[1:], stats[2:]
    ):
        placement = (
            -1
            if element.furniture or element.main_rank < main_rank
            else min(main_rank, 1)
        )
        features = BlockFeatures(
            *current,
            *previous,
            *following,
            placement=placement,
            container_share=(
                0
                if placement
                else container_words[element.container] / max_container_words
            ),
            near_title=not placement and element.container in title_containers,
            in_header=element.header,
            is_heading=element.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
        )
        results.append((text, features))
    return results


def _get_main_content_rank(blocks: list[_Block]) -> int:
    """Return the highest reliable main content rank. Teasers use the same markup but hold little of the text."""
    total_words = sum(block.plain_words for block in blocks)
    for rank in (_ARTICLE, _MAIN_REGION):
        main_blocks = [block for block in blocks if block.element.main_rank >= rank]
        has_title = any(
            block.element.tag == "h1" and block.plain_words for block in main_blocks
        )
        if (
            has_title
            or sum(block.plain_words for block in main_blocks)
            > _LARGE_SHARE * total_words
        ):
            return rank
    return 0


class _BlockParser:
    """Single-pass HTML parser that tolerates unclosed tags and unmatched closing tags."""

    def __init__(self) -> None:
        self._elements = [_Element("")]
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        self._open_blocks = self._elements[:]
        self._blocks: list[_Block] = []
        self._parts: list[str] = []
        self._linked_words = 0

    def flatten(self, page: str) -> list[_Block]:
        tokens = _MARKUP.split(page)
        for text, closing, tag, attributes in zip(
            tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            self._add_text(text)
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(tokens[-1])
        self._end_block()
        self._settle_hints()
        return self._blocks

    def _settle_hints(self) -> None:
        """Aggregate subtree totals bottom-up, then propagate hints top-down. Parents always precede their children."""
        root, *elements = self._elements
        for block in self._blocks:
            block.element.blocks += 1
            block.element.plain_words += block.plain_words
        for element in reversed(elements):
            element.parent.blocks += element.blocks
            element.parent.plain_words += element.plain_words
            element.parent.titled |= element.titled
        for element in elements:
            # An element with the title and much of the text is a layout wrapper rather than boilerplate, even if it is
            # a form or has a class like "with-sidebar".
            is_large = (
                element.tag in ("article", "main")
                or element.plain_words > _LARGE_SHARE * root.plain_words
            )
            if (
                element.titled
                and is_large
                and element.tag not in (*_BOILERPLATE_TAGS, "header")
            ):
                element.furniture = element.header = False
            element.header |= element.parent.header
            element.furniture |= element.parent.furniture
            element.container = (
                element if element.blocks > 1 else element.parent.container
            )

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._parts.append(
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._open[-1].link:
                self._linked_words += len(self._parts[-1].split())

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = min(self._linked_words / len(words), 1)
            self._blocks.append(
                _Block(" ".join(words), len(words), link_density, self._open_blocks[-1])
            )
        self._parts, self._linked_words = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            self._end_block()
        if tag == "a" or tag in _SIBLING_TAGS and self._open_blocks[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS and attributes.endswith("/"):
            return
        element = _build_element(tag, attributes, self._open[-1])
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS or element.furniture:
            self._end_block()
            self._open_blocks.append(element)

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1] is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            self._open_tags[self._open.pop().tag] -= 1


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag,
        parent,
        parent.hidden or tag in _IGNORED_TAGS,
        parent.link,
        parent.code or tag == "code",
    )
    element.titled = tag in ("h1", "main")
    element.header = tag == "header"
    element.furniture = tag in _BOILERPLATE_TAGS or tag == "form"
    element.main_rank = (
        _ARTICLE if tag == "article" else _MAIN_REGION if tag == "main" else 0
    )
    # Skip <html> and <body>, whose classes describe page layout, and code, whose classes are for syntax highlighting.
    if attributes and tag not in ("html", "body") and not element.code:
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        element.link |= tag == "a" and "href" in attrs
        element.hidden |= "hidden" in attrs or bool(
            _INVISIBLE_STYLE.search(attrs.get("style", "").lower())
        )
        if hint_text := " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        ):
            hints = {
                word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)
            }
            element.header |= "header" in hints
            element.furniture |= not hints.isdisjoint(_BOILERPLATE_KEYWORDS)
            if not (
                element.main_rank
                or element.header
                or element.furniture
                or hints.isdisjoint(_MAIN_CONTENT_KEYWORDS)
            ):
                element.main_rank = _MAIN_REGION
    element.main_rank = max(element.main_rank, parent.main_rank)
    return element
