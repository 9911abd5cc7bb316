"""Split a web page into a flat list of text blocks and extract shallow features for boilerplate detection.

The word count and link density of a block and its two neighbours follow Kohlschütter, Fankhauser and Nejdl,
"Boilerplate Detection using Shallow Text Features" (2010). These alone can't distinguish a one-word paragraph from a
caption, or a long comment from a paragraph, so additional flags describe the block's position in the markup.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "is_list_item",
    "in_furniture",
    "in_article",
    "beside_article",
    "in_densest_box",
    "has_headline",
    "before_headline",
    "in_core",
    "nested_in_core",
    "core_is_body",
    "core_is_long",
)
# Page-level features are boolean, since raw counts would let the decision tree overfit its small training set.
LONG_CORE_WORDS = 50

# Inline elements don't end a block, void elements have no end tag, and non-text elements aren't rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("p li blockquote pre dd dt".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
# Tags that are closed by the next start tag of the same name, unless one of the listed tags is open between them.
IMPLICITLY_CLOSED_TAGS = {
    "p": (),
    "a": (),
    "li": ("ul", "ol", "menu"),
    "td": ("table",),
    "tr": ("table",),
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# The keyword "header" also indicates boilerplate, unless it appears with one of these words.
ARTICLE_WORDS = frozenset("article content entry post section story".split())
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Unicode whitespace other than a single plain space. Excludes four control characters that Python's \s also matches.
IRREGULAR_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2,}|[^\S\x1c-\x20]")
# Numbers this long are not valid code points, and Python refuses to parse integers with thousands of digits.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the range of block indices it contains."""

    tag: str
    parent: "_Element | None"
    first: int
    end: int = 0
    box: "_Element | None" = None
    kind: str = ""
    is_unseen: bool = False
    is_furniture: bool = False


@dataclass(slots=True)
class _Block:
    text: str
    link_density: float
    element: _Element


class _BlockParser(HTMLParser):
    """Parser that splits a page into text blocks in linear time, even with deeply nested or unclosed tags."""

    def __init__(self):
        super().__init__()
        root = _Element("", None, 0)
        root.box = root
        self.blocks: list[_Block] = []
        self.elements = [root]
        self._open = [root]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._linked_chars = 0
        self._holder = root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._end_block()
        if tag in VOID:
            return
        if tag in IMPLICITLY_CLOSED_TAGS and self._depth(tag) > max(
            map(self._depth, IMPLICITLY_CLOSED_TAGS[tag]), default=0
        ):
            self.handle_endtag(tag)
        elif tag in CONTAINER_TAGS or tag in HEADING_TAGS:
            self.handle_endtag("p")
        parent = self._open[-1]
        element = _Element(tag, parent, len(self.blocks))
        element.box = element if tag in CONTAINER_TAGS else parent.box
        element.kind = parent.kind if tag in INLINE_TAGS else tag
        element.is_unseen = (
            parent.is_unseen
            or tag in NON_TEXT_TAGS
            or any(_is_hidden_attribute(*attribute) for attribute in attrs)
        )
        element.is_furniture = tag not in INLINE_TAGS and _has_boilerplate_name(
            tag, attrs
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        if element.is_furniture or tag in CONTAINER_TAGS:
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS and tag not in VOID:
            self._end_block()
        if depth := self._depth(tag):
            self._close_down_to(depth)

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_unseen or not self._parts and data.isspace():
            return
        if not self._parts:
            self._holder = self._open[-1]
        self._parts.append(data)
        if self._depth("a"):
            self._linked_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![…>` as browsers do; some Python versions raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> None:
        """Parse a full page. A truncated tag or comment is dropped, whereas `close` would emit it as text."""
        self.feed(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html) + "\n")
        self._end_block()
        self._close_down_to(1)
        self._open[0].end = len(self.blocks)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.blocks)
            self._depths[element.tag].pop()

    def _end_block(self) -> None:
        if self._parts:
            text = IRREGULAR_WHITESPACE_PATTERN.sub(" ", "".join(self._parts)).strip(
                " "
            )
            if text:
                self.blocks.append(
                    _Block(text, min(self._linked_chars / len(text), 1), self._holder)
                )
            self._parts, self._linked_chars = [], 0


def _is_hidden_attribute(name: str, value: str | None) -> bool:
    return (
        name == "hidden"
        or name == "style"
        and HIDDEN_STYLE_PATTERN.search(value or "") is not None
    )


def _has_boilerplate_name(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    identifiers = " ".join(
        value for name, value in attrs if value and name in ("class", "id", "role")
    )
    words = set(map(str.lower, IDENTIFIER_WORD_PATTERN.findall(identifiers)))
    return (
        bool(words & BOILERPLATE_WORDS)
        or "header" in words
        and not words & ARTICLE_WORDS
    )


def _coverage_mask(elements: list[_Element], n_blocks: int) -> np.ndarray:
    """Return a boolean mask of the blocks contained in any of the given elements."""
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _boilerplate_mask(blocks: list[_Block], elements: list[_Element]) -> np.ndarray:
    """Return a boolean mask of the blocks inside boilerplate elements.

    The first <h1> in an <article> or <main> is excluded, and boilerplate markers on that container and its ancestors
    are ignored.
    """
    content_elements = [
        element for element in elements if element.tag in ("article", "main")
    ]
    in_content = _coverage_mask(content_elements, len(blocks))
    headline_idx = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.element.kind == "h1" and in_content[i]
        ),
        None,
    )
    wrappers, reached_container = set(), False
    element = None if headline_idx is None else blocks[headline_idx].element
    while element:
        reached_container = reached_container or element.tag in ("article", "main")
        if reached_container:
            wrappers.add(element)
        element = element.parent
    mask = _coverage_mask(
        [elem for elem in elements if elem.is_furniture and elem not in wrappers],
        len(blocks),
    )
    if headline_idx is not None:
        mask[headline_idx] = False
    return mask


def _find_headline(
    blocks: list[_Block], is_content: np.ndarray, densest: _Element
) -> int | None:
    """Return the index of the headline block, or None if no content block is an <h1>.

    Prefers the last content <h1> at or before the start of the densest container's text, since an earlier one is
    usually the site name. Falls back to the first content <h1>.
    """
    h1_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.kind == "h1" and is_content[i]
    ]
    text_start = next(
        i for i, block in enumerate(blocks) if block.element.box is densest
    )
    return max(
        (i for i in h1_indices if i <= text_start),
        default=min(h1_indices, default=None),
    )


def _find_headline_container(
    blocks: list[_Block], headline_idx: int, is_body_text: np.ndarray
) -> _Element:
    """Return the smallest container that holds both the headline and the first body text block after it."""
    body_start = headline_idx + int(np.argmax(is_body_text[headline_idx:]))
    container = blocks[headline_idx].element.box
    while container.parent and container.end <= body_start:
        container = container.parent.box
    return container


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's block texts in document order, and a matrix with one row of `FEATURES` per block.

    A page's *core* is its headline's container or, without a headline, the container with the most content words
    (words in non-boilerplate blocks with low link density). An enclosing <article> takes precedence over either.
    """
    parser = _BlockParser()
    parser.read(html)
    blocks = parser.blocks
    n_blocks = len(parser.blocks)
    if not blocks:
        return [], np.empty((0, len(FEATURES)))
    word_counts = np.array([0, *(block.text.count(" ") + 1 for block in blocks), 0])
    link_densities = np.array([0, *(block.link_density for block in blocks), 0])
    kinds = [block.element.kind for block in blocks]
    is_prose = np.array([kind in PROSE_TAGS for kind in kinds])
    in_boilerplate = _boilerplate_mask(blocks, parser.elements)
    articles = [element for element in parser.elements if element.tag == "article"]
    in_article = _coverage_mask(articles, n_blocks) & ~in_boilerplate
    is_content = ~in_boilerplate & (link_densities[1:-1] < 0.5)

    words_per_container = Counter()
    for block, n_words in zip(blocks, (word_counts[1:-1] * is_content).tolist()):
        words_per_container[block.element.box] += n_words
    densest = max(words_per_container, key=words_per_container.get)
    headline_idx = _find_headline(blocks, is_content, densest)
    core = (
        densest
        if headline_idx is None
        else _find_headline_container(
            blocks, headline_idx, is_content & (is_prose | (word_counts[1:-1] > 20))
        )
    )
    core = next(
        (
            article
            for article in articles
            if article.first <= core.first and core.end <= article.end
        ),
        core,
    )
    in_core = _coverage_mask([core], n_blocks)
    columns = {
        "words": word_counts[1:-1],
        "link_density": link_densities[1:-1],
        "previous_words": word_counts[:-2],
        "previous_link_density": link_densities[:-2],
        "next_words": word_counts[2:],
        "next_link_density": link_densities[2:],
        "is_heading": [kind in HEADING_TAGS for kind in kinds],
        "is_prose": is_prose,
        "is_list_item": [kind == "li" for kind in kinds],
        "in_furniture": in_boilerplate,
        "in_article": in_article,
        "beside_article": ~in_article & in_article.any(),
        "in_densest_box": _coverage_mask([densest], n_blocks),
        "has_headline": np.full(n_blocks, headline_idx is not None),
        "before_headline": np.arange(n_blocks) < (headline_idx or 0),
        "in_core": in_core,
        "nested_in_core": in_core & [block.element.box is not core for block in blocks],
        "core_is_body": np.full(n_blocks, core.tag in ("body", "")),
        "core_is_long": np.full(
            n_blocks, word_counts[1:-1] @ (in_core & is_content) >= LONG_CORE_WORDS
        ),
    }
    return [block.text for block in blocks], np.array(
        [columns[name] for name in FEATURES], float
    ).T
