"""Build labelled training pages (`html` and `main_text`) for unlabelled corpora.

Pages with unambiguous markup are labelled automatically. A model trained only on those would depend on such markup,
so they are supplemented with synthetic pages in varied layouts, whose main text is known by construction.
"""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.tasks import annotate
from txlens.llm.webpages.blocks import (
    CONTENT,
    HEADINGS,
    PART_NAMES,
    extract_leaf_blocks,
)

# Semantic HTML tags and typical boilerplate text, by page section.
LANDMARK_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "content": "article",
}
BOILERPLATE_TEXTS = {
    "advert": "Advertisement",
    "comment": "Comments",
    "footer": "© All rights reserved.",
    "form": "Subscribe to our newsletter",
    "notice": "We use cookies.",
    "sidebar": "Related",
}


def _infer_main_text_from_markup(html: str) -> str | None:
    """Return the sole article's text if it has only headings and paragraphs and the rest is marked as boilerplate."""
    blocks = extract_leaf_blocks(html)
    candidates = [block for block in blocks if block.element.part in (CONTENT, "none")]
    parents = {block.element.parent for block in candidates}
    is_plain = all(
        block.element.tag in {"p", *HEADINGS} and block.link_share < 0.3
        for block in candidates
    )
    if len(parents) == 1 and is_plain and (article := parents.pop()).tag == "article":
        return (
            "\n".join(block.text for block in candidates)
            if article.end - article.first == len(candidates)
            else None
        )
    return None


def label_pages_from_markup(pages: DataFrame) -> DataFrame:
    """Infer `main_text` from each page's markup, dropping pages where it is ambiguous."""

    def label(htmls: pa.Array) -> dict[str, pa.Array]:
        return {
            "main_text": pa.array(
                map(_infer_main_text_from_markup, htmls.to_pylist()), pa.string()
            )
        }

    return annotate(pages.select("html"), "html", "main_text string", label).filter(
        F.col("main_text").isNotNull()
    )


class SyntheticPage:
    """A page of random words whose sections are marked by semantic HTML tags, by class names, or not at all."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._style = self._random.choice(
            ["elements", "elements", "classes", "classes", "bare"]
        )
        self._lines: list[str] = []
        before = self._some("notice", "header", "menu", "advert", "form", chance=0.55)
        after = self._some("comment", "sidebar", "advert", "form", "menu", chance=0.4)
        content = self._some("sidebar", "menu", chance=0.15) + self._article() + after
        if self._chance(0.4):
            content = (
                f"<main>{content}</main>"
                if self._style == "elements"
                else self._marked(CONTENT, content)
            )
        body = (
            before
            + content
            + self._some("footer", chance=0.85)
            + self._some("notice", chance=0.15)
        )
        wrapper = self._random.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 7, 1]
        )[0]
        self.html = f"<html><body>{wrapper.format(body)}</body></html>"
        if self._chance(0.06):
            self._lines.clear()
            self.html = self._line("h1", 2, 9) if self._chance(0.3) else ""
            self.html += self._body(self._random.choice([1, 1, 2, 5]))
        self.main_text = "\n".join(self._lines)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(
        self, min_words: int, max_words: int, period_probability: float = 0.0
    ) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        words = (
            "".join(self._random.choices("aeioulmnrst", k=self._random.randint(2, 9)))
            for _ in range(count)
        )
        return " ".join(words) + "." * self._chance(period_probability)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words, 0.1)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.65)
            else " | ".join(links)
        )

    def _marked(self, section: str, inner_html: str) -> str:
        if section == "form" and self._chance(0.8):
            return f"<form>{inner_html}</form>"
        if self._style == "elements" and section in LANDMARK_TAGS:
            return f"<{LANDMARK_TAGS[section]}>{inner_html}</{LANDMARK_TAGS[section]}>"
        name = (
            self._random.choice(PART_NAMES[section].split())
            if self._style != "bare" and self._chance(0.9)
            else ""
        )
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def _some(self, *section_names: str, chance: float) -> str:
        return "".join(
            self._marked(name, self._surrounding(name))
            for name in section_names
            if self._chance(chance)
        )

    def _surrounding(self, section: str) -> str:
        """Generate the inner HTML of a boilerplate section."""
        boilerplate = BOILERPLATE_TEXTS.get(section, "") * self._chance(0.5)
        heading = "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), boilerplate or self._words(1, 3)
        )
        prose = self._random.choice(["<p>{} {}</p>", "{} {}"]).format(
            boilerplate, self._words(2, 60, 0.8)
        )
        if section == "menu":
            return self._links(3)
        if section == "header":
            template = self._random.choice(
                ["<div>{}</div>", "<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "{}"]
            )
            return (
                template.format(self._words(1, 2))
                + prose * self._chance(0.3)
                + self._some("menu", chance=0.5)
            )
        if section == "comment":
            tag = self._random.choice(
                ["div", "div", "li", "article" if self._style == "elements" else "div"]
            )
            byline = f"<div>{self._words(1, 3)} wrote:</div>" * self._chance(0.5)
            comments = (
                f"{byline}<p>{self._words(3, 90, 0.8)}</p>"
                for _ in range(self._random.randint(1, 5))
            )
            layout = self._random.choice([f"<{tag}>{{}}</{tag}>"] * 3 + ["{}"])
            return heading * self._chance(0.7) + "".join(map(layout.format, comments))
        if section in ("sidebar", "footer"):
            inner_html = self._random.choice(
                [prose, self._links(9), prose + self._links(9)]
            )
            return heading * (section == "sidebar" and self._chance(0.7)) + inner_html
        return prose

    def _line(
        self, tag: str, min_words: int, max_words: int, period_probability: float = 0.2
    ) -> str:
        """Generate one main text block, sometimes ending in a link, and record its text."""
        prefix = self._words(min_words, max_words)
        suffix = self._words(1, 3, period_probability)
        if self._chance(0.02):
            prefix += " " + self._random.choice(list(BOILERPLATE_TEXTS.values()))
        self._lines.append(f"{prefix} {suffix}")
        suffix_html = (
            f'<a href="/">{suffix}</a>'
            if tag not in HEADINGS and self._chance(0.15)
            else suffix
        )
        return f"<{tag}>{prefix} {suffix_html}</{tag}>"

    def _body(self, length: int) -> str:
        paragraph_tag = self._random.choices(["p", "div"], [9, 1])[0]
        parts = []
        containers = {
            "li": "ul",
            "td": "table",
            "dd": "dl",
            "p": "blockquote",
            "figcaption": "figure",
        }
        for kind in self._random.choices(
            ["prose", "heading", "group", "quote", "insert"], [20, 3, 3, 1, 2], k=length
        ):
            if kind == "group" and parts:
                tag = self._random.choice(["li", "li", *containers])
                inner_html = "".join(
                    self._line(tag, 1, 20, 0.5)
                    for _ in range(self._random.randint(1, 4))
                )
                parts.append(
                    f"<{containers[tag]}>{'<tr>' * (tag == 'td')}{inner_html}</{containers[tag]}>"
                )
            elif kind == "insert" and parts and self._style != "bare":
                parts.append(
                    self._some(
                        self._random.choice(
                            ["advert", "sidebar", "menu", "form", "notice"]
                        ),
                        chance=1,
                    )
                )
            elif kind == "quote":
                parts.append(
                    self._line(self._random.choice(["blockquote", "pre"]), 3, 40, 0.6)
                )
            else:
                if kind == "heading":
                    parts.append(
                        self._line(self._random.choice(["h2", "h3", "h4"]), 1, 6)
                    )
                parts.append(self._line(paragraph_tag, 1, 150, 0.85))
        return "".join(parts)

    def _article(self) -> str:
        header = (
            self._line(self._random.choices(["h1", "h2"], [9, 1])[0], 2, 10)
            if self._chance(0.9)
            else ""
        )
        if self._style != "bare" and self._chance(0.2):
            header = self._marked(
                "header", header + f"<div>{self._words(2, 6)}</div>" * self._chance(0.5)
            )
        layouts = [("{}", 1), ("<div>{}</div>", 1), ("<section>{}</section>", 3)]
        layout, count = self._random.choices(layouts, [6, 2, 1])[0]
        body = "".join(
            layout.format(self._body(self._random.choice([1, 2, 4, 8, 12])))
            for _ in range(count)
        )
        footer = (
            ""
            if self._style == "bare"
            else self._some("menu", "footer", "sidebar", "comment", chance=0.12)
        )
        return self._marked(CONTENT, header + body + footer)


def generate_synthetic_pages(spark: SparkSession, count: int) -> DataFrame:
    """Generate `count` synthetic pages deterministically."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [SyntheticPage(seed) for seed in batch["id"].to_pylist()]
            yield pa.record_batch(
                {
                    "html": [page.html for page in pages],
                    "main_text": [p.main_text for p in pages],
                }
            )

    return spark.range(count).mapInArrow(
        generate_batches, "html string, main_text string"
    )
