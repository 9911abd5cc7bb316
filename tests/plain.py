"""Pure-Python reference implementations of logic SQL can't express: HTML parsing, strict JSON and the label schema."""

import json
import re
from collections import defaultdict
from html.parser import HTMLParser

from pyspark.sql.types import StructType

from jobsift.schemas import (
    BIGINT,
    BOOLEAN,
    LABEL_TEMPLATE,
    LEAF_BY_NAME,
    RECORD_COLUMNS,
    SKILL_LISTS,
    TEXT,
    TEXTS,
)


def trim(text):
    return re.sub(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", text or "")


def get_leaf_value(row, name):
    for key in LEAF_BY_NAME[name].path.split("."):
        row = (row or {}).get(key)
    return row


def skills_by_posting(labels):
    skills = defaultdict(set)
    for row in labels:
        if row["job_id"] is not None:
            items = (
                item
                for field in SKILL_LISTS
                for item in get_leaf_value(row, field.name) or []
            )
            skills[row["job_id"]] |= {trim(item).lower() for item in items} - {""}
    return dict(skills)


def latest_row_by_posting(staged):
    return {
        row["job_id"]: row
        for row in sorted(
            staged, key=lambda row: (row["ingestion_date"], row["source_file"])
        )
    }


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def walk(self):
        for node in self.content:
            yield node
            if isinstance(node, Element):
                yield from node.walk()

    def is_a(self, compound_selector):
        siblings = [node for node in self.parent.content if isinstance(node, Element)]
        sibling_groups = {
            "child": siblings,
            "of-type": [node for node in siblings if node.tag == self.tag],
        }
        for simple_selector in re.findall(r"\[.*?\]|[.#:]?[\w()-]+", compound_selector):
            if match := re.fullmatch(r"\[(.*?)(\*?)='(.*)'\]", simple_selector):
                value = self.attributes.get(match[1])
                is_match = value is not None and (
                    match[3] in value if match[2] else match[3] == value
                )
            elif match := re.fullmatch(
                r":\w+-(child|of-type)\(?(\d*)\)?", simple_selector
            ):
                is_match = sibling_groups[match[1]].index(self) + 1 == int(
                    match[2] or 1
                )
            else:
                classes = [
                    "." + name for name in self.attributes.get("class", "").split()
                ]
                is_match = simple_selector in (
                    self.tag,
                    f"#{self.attributes.get('id')}",
                    *classes,
                )
            if not is_match:
                return False
        return True

    def matches(self, selector_parts):
        if self.parent is None or not self.is_a(selector_parts[-1]):
            return False
        if len(selector_parts) == 1:
            return True
        if selector_parts[-2] == ">":
            return self.parent.matches(selector_parts[:-2])
        ancestor = self.parent
        while ancestor and not ancestor.matches(selector_parts[:-1]):
            ancestor = ancestor.parent
        return ancestor is not None


class Tree(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element(None, {}, None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        element = Element(
            tag, {name: value or "" for name, value in attributes}, self.open
        )
        self.open.content.append(element)
        if tag not in ("br", "img", "meta", "input", "link", "hr"):
            self.open = element

    def handle_endtag(self, tag):
        if self.open.tag == tag:
            self.open = self.open.parent

    def handle_comment(self, text):
        self.open.content.append(None)

    def handle_data(self, text):
        if self.open.content and isinstance(self.open.content[-1], str):
            self.open.content[-1] += text
        elif self.open.tag not in ("script", "style"):
            self.open.content.append(text)


def extract_page_fields(html, selectors):
    """Return the value of each field whose selector matches an element."""
    elements = [node for node in Tree(html).root.walk() if isinstance(node, Element)]
    fields = {}
    for field, selector, read_as in selectors:
        element = next(
            (element for element in elements if element.matches(selector.split())), None
        )
        if element and read_as in ("text", "lines"):
            texts = [trim(node) for node in element.walk() if isinstance(node, str)]
            fields[field] = ("" if read_as == "text" else "\n").join(
                filter(None, texts)
            )
        elif element:
            fields[field] = element.attributes.get(read_as)
    return fields


def is_page(row):
    return (
        row["source_file"].endswith((".html", ".htm"))
        and "<html" in (row["html"] or "").lower()
    )


def extract_job_id(url):
    path = (url or "").partition("?")[0]
    id_prefixes = ("/view/", "/jobs/", "/postings/", "/opportunities/")
    for text, min_digits, prefixes in [
        (url or "", 8, id_prefixes),
        (path, 10, "/"),
        (path, 8, ""),
    ]:
        for match in re.finditer("[0-9]+", text):
            if len(match[0]) >= min_digits and text[: match.start()].endswith(prefixes):
                return match[0]
    return None


def parse_page_record(row, selectors):
    fields = extract_page_fields(row["html"], selectors)
    fields |= {
        "job_id": extract_job_id(fields.get("job_link")),
        "source_file": row["source_file"],
    }
    return {name: fields.get(name) for name in RECORD_COLUMNS}


def parse_json_object(text):
    """Parse the text as a JSON object, returning None if it is invalid or not an object."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def has_type(value, data_type):
    if data_type == TEXTS:
        return isinstance(value, list) and all(
            item is None or isinstance(item, str) for item in value
        )
    if data_type == BIGINT:
        return type(value) is int and -(2**63) <= value < 2**63
    return isinstance(value, {TEXT: str, BOOLEAN: bool}.get(data_type, dict))


def conform_to_type(value, data_type=LABEL_TEMPLATE):
    if isinstance(data_type, StructType):
        value = value if isinstance(value, dict) else {}
        legacy = {
            "database_technologies": value.get("databases"),
            "other_benefits_keywords": value.get("other_benefits"),
        }
        return {
            field.name: conform_to_type(
                (legacy | value).get(field.name), field.dataType
            )
            for field in data_type
        }
    if data_type == TEXTS:
        return (
            [item for item in value if isinstance(item, str)]
            if isinstance(value, list)
            else []
        )
    if data_type == BIGINT and isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return value if has_type(value, data_type) else None


def fits(value, data_type):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return all(
            key in data_type.names and fits(child, data_type[key].dataType)
            for key, child in value.items()
        )
    return value is None or has_type(
        conform_to_type(value, data_type) if data_type == BIGINT else value, data_type
    )


def answer_status(text):
    answer = parse_json_object(text)
    if answer is None:
        return "bad_json" if trim(text) else "no_reply"
    answer.pop("job_id", None)
    return "loaded" if fits(answer, LABEL_TEMPLATE) else "schema_mismatch"


def latest_replies(replies):
    return {
        row["job_id"]: row["raw_json"]
        for row in sorted(replies, key=lambda row: row["reply_id"])
    }


def label_outcomes(staged, labelled_ids, replies):
    """Map each unlabelled posting to (status, label); the label is None unless the status is "loaded"."""
    answers, outcomes = latest_replies(replies), {}
    for job_id, row in latest_row_by_posting(staged).items():
        if job_id not in labelled_ids:
            status = (
                answer_status(answers.get(job_id))
                if trim(row["job_description"])
                else "blank_text"
            )
            outcomes[job_id] = status, (
                conform_to_type(json.loads(answers[job_id]))
                if status == "loaded"
                else None
            )
    return outcomes
