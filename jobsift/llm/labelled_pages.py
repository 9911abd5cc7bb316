"""Generate a small training set of synthetic pages with known main text for the default block classifier.

The classifier uses only structural features, so the words are numbered placeholders. Pages come in four styles:
HTML5 sectioning elements, descriptive class names, unnamed divs, and a flat layout with no article container,
where the article boundary can only be inferred from the words and links of a block and its neighbours.
"""

import itertools
import random

from pyspark.sql import DataFrame, SparkSession

NUM_LABELLED_PAGES = 600
PAGE_STYLES = ("elements", "classes", "bare", "flat")


class _PageWriter:
    """Generates one synthetic page and records the blocks that belong to its article."""

    def __init__(self, seed: int):
        self.main_blocks: list[str] = []
        self._random = random.Random(seed)
        self._style = PAGE_STYLES[seed % len(PAGE_STYLES)]
        self._names_parts = self._style in ("elements", "classes")
        self._clutter = self._random.choice([0.1, 0.4, 0.7, 0.9])
        self._serial = itertools.count()

    def page(self) -> str:
        if self._chance(0.06):
            return self._main("body", 50, 300)
        above = self._some(self._notice, self._masthead, self._menu, self._advert)
        below = self._some(self._comments, self._form, self._advert)
        article = self._article() if self._chance(0.97) else ""
        columns = [self._maybe_boxed(article + below), self._some(self._sidebar)]
        self._random.shuffle(columns)
        body = (
            above
            + self._maybe_boxed("".join(columns))
            + self._some(self._footer, self._notice)
        )
        return f"<html><head><title>{self._text(3, 9)}</title></head><body>{self._maybe_boxed(body)}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *writers) -> str:
        return "".join(write() for write in writers if self._chance(self._clutter))

    def _several(self, write, min_count: int, max_count: int) -> str:
        return "".join(
            write() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._serial)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _remark(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, occasionally exceeding `max_words` to match the longest article paragraphs."""
        return self._text(min_words, 8 * max_words if self._chance(0.12) else max_words)

    def _link(self, max_words: int = 3) -> str:
        return f"<a href='/'>{self._text(1, max_words)}</a>"

    def _links(self, max_words: int) -> str:
        items = self._several(
            lambda: f"<li>{self._link(max_words)}</li>",
            2,
            30 if self._chance(0.1) else 6,
        )
        return f"<ul>{items}</ul>"

    def _maybe_boxed(self, content: str) -> str:
        return (
            f"<div>{content}</div>"
            if self._style != "flat" and self._chance(0.5)
            else content
        )

    def _maybe_prose(self, content: str) -> str:
        return f"<p>{content}</p>" if self._chance(0.5) else content

    def _part(self, tag: str, class_name: str, content: str) -> str:
        """Wrap a section in the page's markup style. Styles that use class names still omit some at random."""
        if not self._names_parts or tag == "div" and self._chance(0.25):
            return f"<div>{content}</div>"
        tag = tag if self._style == "elements" else "div"
        return f"<{tag} class='{class_name}'>{content}</{tag}>"

    def _masthead(self) -> str:
        site_name = self._random.choice(
            [f"<h1>{self._link()}</h1>", f"<div>{self._link()}</div>", self._text(1, 3)]
        )
        return self._part(
            "header", "masthead", site_name + self._maybe_prose(self._text(0, 10))
        )

    def _menu(self) -> str:
        inline_links = self._several(lambda: self._link() + " | ", 3, 7)
        return self._part(
            "nav", "menu", self._links(2) if self._chance(0.7) else inline_links
        )

    def _notice(self) -> str:
        return self._part(
            "div",
            "notice",
            self._maybe_prose(f"{self._remark(8, 45)} {self._some(self._link)}"),
        )

    def _pitch(self) -> str:
        return self._maybe_prose(
            self._remark(3, 30) if self._chance(0.6) else self._link(12)
        )

    def _advert(self) -> str:
        return self._part("div", "ad", self._pitch())

    def _form(self) -> str:
        return f"<form><p>{self._remark(4, 25)}</p><label>{self._text(1, 3)}</label><input></form>"

    def _sidebar(self) -> str:
        about = self._several(lambda: f"<p>{self._remark(8, 50)}</p>", 0, 2)
        return self._part(
            "aside", "sidebar", f"<h3>{self._text(1, 3)}</h3>{about}{self._links(9)}"
        )

    def _comments(self) -> str:
        def write_comment() -> str:
            author = self._random.choice([self._link(2), self._text(2, 6), ""])
            return f"<div><div>{author}</div>{self._maybe_prose(self._remark(3, 70))}</div>"

        return self._part(
            "div",
            "comments",
            f"<h3>{self._text(0, 3)}</h3>{self._several(write_comment, 1, 5)}",
        )

    def _footer(self) -> str:
        links = self._some(lambda: self._links(2))
        return self._part(
            "footer", "footer", links + self._maybe_prose(self._remark(3, 30))
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._text(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        if tag == "p" and len(words) > 3 and self._chance(0.3):
            n_link_words = self._random.randint(1, min(12, len(words)))
            words[-n_link_words:] = [
                f"<a href='/'>{' '.join(words[-n_link_words:])}</a>"
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        writer_weights = {
            lambda: self._main(paragraph_tag, 15, 140): 12,
            lambda: self._main(paragraph_tag, 1, 14): 5,
            lambda: self._main(paragraph_tag, 140, 700): 1.5,
            lambda: self._main("h2", 1, 8) + self._main(paragraph_tag, 10, 90): 2,
            lambda: f"<ul>{self._several(lambda: self._main('li', 1, 18), 2, 4)}</ul>": 1,
            lambda: f"<table><tr>{self._several(lambda: self._main('td', 1, 6), 2, 4)}</tr></table>": 0.5,
            lambda: self._main("blockquote", 4, 40): 1,
            lambda: self._main("p", 2, 12)
            .replace("<p>", "<p><a href='/'>")
            .replace("</p>", "</a></p>"): 0.5,
            lambda: f"<div class='ad'>{self._pitch()}</div>": 1,
            lambda: f"<p class='promo'>{self._random.choice([self._text(3, 30), self._link(12)])}</p>": 1,
        }
        return self._random.choices(
            list(writer_weights), list(writer_weights.values())
        )[0]()

    def _article(self) -> str:
        paragraph_tag = "p" if self._chance(0.85) else "div"
        headline = self._main("h1", 1, 14) if self._chance(0.85) else ""
        if headline and self._chance(0.25):
            text = self._several(lambda: self._main("p", 1, 40), 1, 2)
        else:
            text = self._main(
                paragraph_tag, 1 if headline and paragraph_tag == "p" else 60, 120
            )
            text += self._several(lambda: self._passage(paragraph_tag), 2, 12)
        related = f"<div>{self._links(8)}</div>" if self._chance(0.25) else ""
        has_inset = self._names_parts and self._chance(0.3)
        inset = self._some(self._sidebar, self._footer, self._form) if has_inset else ""
        content = (
            headline
            + (f"<div>{text}</div>" if self._chance(0.3) else text)
            + related
            + inset
        )
        if self._style == "elements":
            return f"<article>{content}</article>"
        return content if self._style == "flat" else f"<div>{content}</div>"


def made_up_page(seed: int) -> tuple[str, list[str]]:
    """Generate a synthetic page and return its HTML and the text of each article block."""
    writer = _PageWriter(seed)
    return writer.page(), writer.main_blocks


def generate_labelled_pages(
    spark: SparkSession, seeds: range = range(NUM_LABELLED_PAGES)
) -> DataFrame:
    """Generate one synthetic page per seed, with columns `html` and `main_blocks`."""
    return spark.createDataFrame(
        list(map(made_up_page, seeds)), "html string, main_blocks array<string>"
    )
