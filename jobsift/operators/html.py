"""Extract fields from HTML pages using CSS selectors.

Spark has no HTML parser, so this step runs Python's `HTMLParser` on Arrow batches. Each page is scanned once
for all selectors, without building a DOM tree.
"""

import logging
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from jobsift.functions.text import WHITESPACE
from jobsift.schemas import TEXT, TEXTS, merge_structs, struct

log = logging.getLogger(__name__)

# Pickle this module by value so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup: it is either skipped or read as plain text.
_SKIPPED = ("script", "style")
_PLAIN_TEXT = ("title", "textarea")
_BLOCK_TAGS = (
    "address article aside blockquote dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "li main nav ol p pre section table ul"
).split()
# Each rule is (start tags, elements they close, scope boundaries). The nearest such open element is implicitly
# closed unless a scope boundary lies in between.
_IMPLIED_END_TAG_RULES = (
    (["li"], ["li"], ["ul", "ol", "menu", "table"]),
    (["dt", "dd"], ["dt", "dd"], ["dl", "table"]),
    (["option"], ["option"], ["select"]),
    (["td", "th", "tr"], ["td", "th"], ["table"]),
    (["tr"], ["tr"], ["table"]),
    (_BLOCK_TAGS, ["p"], ["button", "table"]),
)
_IMPLIED_ENDS_BY_TAG = {
    tag: [
        (end_tag, scope_tags)
        for starts, ends, scope_tags in _IMPLIED_END_TAG_RULES
        if tag in starts
        for end_tag in ends
    ]
    for rule in _IMPLIED_END_TAG_RULES
    for tag in rule[0]
}
# Ampersands that Python would misread as character references: query parameters ('?a=1&copy=2') and overlong numbers.
_LITERAL_AMPERSAND_PATTERN = re.compile(r"&(?=[A-Za-z0-9]{1,32}=|#[0-9]{33})")
_SELECTOR_PART_PATTERN = re.compile(
    r"""(?P<combinator>\s*>\s*|\s+) | (?P<tag>[\w-]+) | \.(?P<class>[\w-]+) | \#(?P<id>[\w-]+)
      | \[(?P<name>[\w:-]+)(?P<test>\*?=)(?P<quote>["']?)(?P<value>.*?)(?P=quote)\]
      | :(?:first|nth)-(?P<among>child|of-type)(?:\((?P<place>\d+)\))?""",
    re.VERBOSE,
)
_MAX_CACHE_SIZE = 1 << 14
_TEXT_SEPARATORS = {"text": "", "lines": "\n"}
_ATTRIBUTE_MATCHERS = {
    "=": lambda value, expected: value == expected,
    "*=": lambda value, expected: expected != "" and expected in value,
    "~=": lambda value, expected: expected in value
    and expected in re.split(r"[ \t\n\f\r]+", value),
}


class Selector(NamedTuple):
    """Maps an output field to a CSS selector. `read_as` is 'text', 'lines' or an attribute name."""

    field: str
    selector: str
    read_as: str


@dataclass
class _SelectorStep:
    """A compound selector: the conditions that a single element must match."""

    child_only: bool = False
    tag: str | None = None
    attributes: list[tuple[str, str, str]] = field(default_factory=list)
    places: set[tuple[str, int]] = field(default_factory=set)

    def accepts(self, attr_values: dict[str, str]) -> bool:
        return all(
            name in attr_values and _ATTRIBUTE_MATCHERS[op](attr_values[name], expected)
            for name, op, expected in self.attributes
        )


def _parse_selector(selector: str) -> list[_SelectorStep]:
    steps = [_SelectorStep()]
    remaining = selector.strip()
    while remaining:
        part = _SELECTOR_PART_PATTERN.match(remaining)
        if not part:
            raise ValueError(
                f"Unsupported syntax at {remaining!r} in selector {selector!r}"
            )
        remaining = remaining[part.end() :]
        if part["combinator"]:
            steps.append(_SelectorStep(child_only=">" in part["combinator"]))
        elif part["tag"]:
            steps[-1].tag = part["tag"].lower()
        elif part["class"]:
            steps[-1].attributes.append(("class", "~=", part["class"]))
        elif part["id"]:
            steps[-1].attributes.append(("id", "=", part["id"]))
        elif part["name"]:
            steps[-1].attributes.append(
                (part["name"].lower(), part["test"], part["value"])
            )
        else:
            steps[-1].places.add((part["among"], int(part["place"] or 1)))
    return steps


class _StartTag(NamedTuple):
    """A parsed start tag: its name, attributes and a bitmask of the steps it matches, ignoring position."""

    tag: str
    values: dict[str, str]
    fits: int


class _Element(NamedTuple):
    """An open element. Sets of steps are bitmasks, in which a selector's steps occupy adjacent bits."""

    tag: str
    steps_for_descendants: int
    steps_for_children: int
    # Running child counts by tag, with the total under the '' key.
    children: dict[str, int]
    # Buffers that collect the text inside this element.
    gatherers: tuple[list[str], ...]


class PageReader(HTMLParser):
    """HTML parser that finds each selector's first match in time linear in the page length."""

    CDATA_CONTENT_ELEMENTS = _SKIPPED + _PLAIN_TEXT

    def __init__(self, selectors: Sequence[Selector]):
        self.steps: dict[int, _SelectorStep] = {}
        self.selector_ending_at: dict[int, Selector] = {}
        self.first_steps = 0
        for selector in selectors:
            self.first_steps |= 1 << len(self.steps)
            for step in _parse_selector(selector.selector):
                self.steps[1 << len(self.steps)] = step
            self.selector_ending_at[max(self.steps)] = selector
        # Pages from one site repeat the same tags in the same positions, so caching saves most of the work.
        self._known_starts: dict[str, _StartTag] = {}
        self._known_ends: dict[str, str] = {}
        self.advance = lru_cache(_MAX_CACHE_SIZE)(self._advance)
        super().__init__()

    def read(self, page: str) -> dict[str, str | None]:
        """Parse a page and return the value of every field whose selector matches an element."""
        self.reset()
        # The newline flushes trailing text. Closing the parser instead would also emit a truncated tag as text.
        self.feed(_LITERAL_AMPERSAND_PATTERN.sub("&amp;", page) + "\n")
        self._end_text()
        texts = {
            selector.field: _TEXT_SEPARATORS[selector.read_as].join(parts)
            for selector, parts in self._texts.items()
        }
        return self._found | texts

    def reset(self) -> None:
        super().reset()
        self._open = [_Element("", self.first_steps, 0, {}, ())]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._found: dict[str, str | None] = {}
        self._texts: dict[Selector, list[str]] = {}
        self._text: list[str] = []

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is expensive and not needed here."""
        return end

    def parse_starttag(self, start: int) -> int:
        end = self.rawdata.find(">", start) + 1
        if cached_tag := self._known_starts.get(self.rawdata[start:end]):
            self._begin(*cached_tag)
            return end
        return super().parse_starttag(start)

    def parse_endtag(self, start: int) -> int:
        end = self.rawdata.find(">", start) + 1
        if tag := self._known_ends.get(self.rawdata[start:end]):
            self.handle_endtag(tag)
            return end
        return super().parse_endtag(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_values = {name: value or "" for name, value in reversed(attrs)}
        match_mask = sum(
            bit
            for bit, step in self.steps.items()
            if step.tag in (None, tag) and step.accepts(attr_values)
        )
        if len(self._known_starts) >= _MAX_CACHE_SIZE:
            self._known_starts, self._known_ends = {}, {}
        if (
            tag not in self.CDATA_CONTENT_ELEMENTS
            and not self.get_starttag_text().endswith("/>")
        ):
            self._known_starts[self.get_starttag_text()] = _StartTag(
                tag, attr_values, match_mask
            )
            self._known_ends[f"</{tag}>"] = tag
        self._begin(tag, attr_values, match_mask)

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        if depth := self._depths[tag][-1]:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.gatherers and element.tag not in _SKIPPED:
            self._text.append(unescape(data) if element.tag in _PLAIN_TEXT else data)

    def handle_comment(self, data: str) -> None:
        self._end_text()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; some Python versions raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def _begin(self, tag: str, attr_values: dict[str, str], match_mask: int) -> None:
        self._end_text()
        for end_tag, scope_tags in _IMPLIED_ENDS_BY_TAG.get(tag, ()):
            if (depth := self._depths[end_tag][-1]) and all(
                depth > self._depths[scope][-1] for scope in scope_tags
            ):
                self._close(depth)
        parent = self._open[-1]
        nth_child = parent.children[""] = parent.children.get("", 0) + 1
        nth_of_type = parent.children[tag] = parent.children.get(tag, 0) + 1
        descendant_steps = 0
        child_steps = 0
        text_buffers = parent.gatherers
        if candidates := match_mask & (
            parent.steps_for_descendants | parent.steps_for_children
        ):
            matched_selectors, descendant_steps, child_steps = self.advance(
                candidates, nth_child, nth_of_type
            )
            for selector in matched_selectors:
                if selector.field not in self._found:
                    self._found[selector.field] = attr_values.get(selector.read_as)
                    if selector.read_as in _TEXT_SEPARATORS:
                        text_buffers += (self._texts.setdefault(selector, []),)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            descendant_steps |= parent.steps_for_descendants
            self._open.append(
                _Element(tag, descendant_steps, child_steps, {}, text_buffers)
            )

    def _advance(
        self, candidates: int, nth_child: int, nth_of_type: int
    ) -> tuple[list[Selector], int, int]:
        """Return the selectors an element fully matches, and the next steps for its descendants and children."""
        matched_selectors = []
        descendant_steps = 0
        child_steps = 0
        positions = {("child", nth_child), ("of-type", nth_of_type)}
        for bit, step in self.steps.items():
            if candidates & bit and step.places <= positions:
                if bit in self.selector_ending_at:
                    matched_selectors.append(self.selector_ending_at[bit])
                elif self.steps[bit << 1].child_only:
                    child_steps |= bit << 1
                else:
                    descendant_steps |= bit << 1
        return matched_selectors, descendant_steps, child_steps

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_text(self) -> None:
        if self._text:
            if text := "".join(self._text).strip(WHITESPACE):
                for parts in self._open[-1].gatherers:
                    parts.append(text)
            self._text = []


def _try_read_page(reader: PageReader, page: str) -> dict[str, str | None] | None:
    try:
        return reader.read(page)
    except Exception:
        log.exception("A page of %d characters could not be read", len(page))
        return None


def extract_fields(
    pages: DataFrame, selectors: Sequence[Selector], html_col: str = "html"
) -> DataFrame:
    """Replace `html_col` with one column per selector, plus `matched`, the fields whose selector matched.

    Each field comes from the first matching element. Its text consists of the descendant text nodes, each decoded
    and trimmed. The content of comments, scripts and styles is ignored, and unclosed elements extend to the end
    of the page. A null page matches nothing. An unsupported selector raises on the driver, before any job runs.
    If a page fails to parse, its fields and `matched` are null and the remaining pages are still processed.
    """
    PageReader(selectors)
    fields = [selector.field for selector in selectors]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader(selectors)
        for batch in batches:
            text_type = batch.schema.field(html_col).type
            records = [
                _try_read_page(reader, page.as_py() or "") for page in batch[html_col]
            ]
            result = batch.drop_columns(html_col)
            for name in fields:
                result = result.append_column(
                    name,
                    pa.array(
                        [(record or {}).get(name) for record in records], text_type
                    ),
                )
            matched = [None if record is None else list(record) for record in records]
            yield result.append_column(
                "matched", pa.array(matched, pa.list_(text_type))
            )

    extracted_schema = struct(**dict.fromkeys(fields, TEXT), matched=TEXTS)
    return pages.mapInArrow(
        extract, merge_structs(pages.drop(html_col).schema, extracted_schema)
    )
