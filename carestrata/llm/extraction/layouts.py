"""Synthetic labelled pages for training when no hand-labelled data is available.

Each page surrounds an article of random words with menus, notices, adverts, forms and comments, in one of three markup
styles: semantic tags, containers with descriptive class names, or containers without them. The words themselves are
not features, so the trained model is language-independent. Hand-labelled pages can be added with `union`.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.common.batches import map_partitions
from carestrata.llm.extraction.features import CUES
from carestrata.llm.extraction.main_text import BLOCK_SEPARATOR

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPER_NAMES = (
    "",
    "",
    "page",
    "row",
    "container",
    "content",
    "main",
    "has-sidebar",
    "menu-closed",
    "with-ads",
)


def generate_labelled_pages(spark: SparkSession, num_pages: int = 800) -> DataFrame:
    """Deterministically generate `num_pages` synthetic pages with `html` and `main_text` columns."""

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_LayoutGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    return map_partitions(
        spark.range(num_pages), generate_partition, "html string, main_text string"
    )


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._pick("semantic", "semantic", "named", "named", "bare")
        self._longest_remark = 25 if self._style == "bare" else 70
        self._paragraph_tag = self._pick(*["p"] * 7, "div")
        self._blocks: list[str] = []

    def page(self) -> dict[str, str]:
        top = self._some(
            self._header, self._menu, self._notice, self._advert, self._form
        )
        main_column = self._article() if self._chance(0.96) else ""
        if "<article" in main_column and "<h1" in main_column and self._chance(0.25):
            self._style = "bare"
            main_column += self._some(self._comments)
        main_column = self._wrapped(
            main_column
            + self._some(self._comments, self._sidebar, self._advert, chance=0.3)
        )
        columns = self._random.sample(
            [
                main_column,
                self._some(self._sidebar),
                self._some(self._menu, chance=0.15),
            ],
            3,
        )
        bottom = self._some(
            self._comments, self._form, self._notice, chance=0.25
        ) + self._some(self._footer, chance=0.85)
        body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        if self._chance(0.1):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        html = f'<html><body class="{self._pick(*_WRAPPER_NAMES)}">{body}</body></html>'
        return {
            "html": html if self._chance(0.9) else body,
            "main_text": BLOCK_SEPARATOR.join(self._blocks),
        }

    def _article(self) -> str:
        has_cues = self._style != "bare"
        header = (
            self._content(self._pick("h1", "h1", "h1", "h2"), self._words(1, 12))
            if self._chance(0.85)
            else ""
        )
        header += self._some(self._byline, chance=0.3 * has_cues)
        if header and self._chance(0.25):
            header = self._box("header", header)
        part_counts = (1, 1, 2, 3, 5, 8, 14) if has_cues else (3, 5, 8, 14)
        body = "".join(self._article_part() for _ in range(self._pick(*part_counts)))
        body = self._box("article", body, "div") if self._chance(0.35) else body
        footer = self._some(
            self._byline,
            self._comments,
            self._sidebar,
            self._footer,
            self._form,
            chance=0.12 * has_cues,
        )
        tag = (
            self._pick("article", "article", "main")
            if self._style == "semantic"
            else "div"
        )
        return (
            self._box("article", header + body + footer, tag)
            if self._chance(0.93)
            else header + body + footer
        )

    def _article_part(self) -> str:
        match self._pick(
            *["paragraph"] * 14,
            "heading",
            "list",
            "quote",
            "table",
            "loose",
            "section",
            "inset",
        ):
            case "heading":
                return (
                    self._content(
                        self._pick("h2", "h3", "h4", "h5", "h6"), self._words(1, 8)
                    )
                    + self._paragraph()
                )
            case "list":
                outer_tag, inner = self._pick(
                    ("ul", ["li"]), ("ol", ["li"]), ("dl", ["dt", "dd"])
                )
                items = "".join(
                    self._content(tag, self._words(1, 16))
                    for tag in inner * self._pick(2, 3, 6)
                )
                return f"<{outer_tag}>{items}</{outer_tag}>"
            case "quote":
                outer_tag, inner = self._pick(
                    ("blockquote", "p"),
                    ("figure", "figcaption"),
                    ("div", "pre"),
                    ("div", "p"),
                )
                return f"<{outer_tag}>{self._content(inner, self._words(3, 30))}</{outer_tag}>"
            case "table":
                rows = (
                    "".join(self._content(tag, self._words(1, 4)) for _ in range(2))
                    for tag in ("th", "td", "td")
                )
                return (
                    "<table>"
                    + self._pick("", "<tbody>")
                    + "".join(f"<tr>{row}</tr>" for row in rows)
                    + "</table>"
                )
            case "loose":
                return (
                    self._content(
                        self._pick("span", "div", "blockquote", "pre"), self._prose()
                    )
                    + "<br><br>"
                )
            case "section":
                heading = self._content("h2", self._words(1, 6))
                return f"<section>{heading}{self._paragraph()}{self._paragraph()}</section>"
            case "inset" if self._style != "bare":
                build_boilerplate = self._pick(
                    self._advert,
                    self._advert,
                    self._sidebar,
                    self._form,
                    self._notice,
                    self._menu,
                )
                return self._paragraph() + build_boilerplate()
        return self._paragraph()

    def _paragraph(self) -> str:
        text = (
            self._prose()
            if self._chance(0.75)
            else self._words(1, 8) + self._pick(".", "")
        )
        return self._content(self._paragraph_tag, text)

    def _content(self, tag: str, text: str) -> str:
        self._blocks.append(text)
        words = text.split(" ")
        num_link_words = self._random.randint(1, 3) if self._chance(0.2) else 0
        return f'<{tag}><a href="/">{" ".join(words[:num_link_words])}</a> {" ".join(words[num_link_words:])}</{tag}>'

    def _header(self) -> str:
        tag = self._pick("div", "div", "h1", "p")
        site_name = self._pick(self._link(1, 3), self._words(1, 3))
        return self._box(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self._some(self._line, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 2))

    def _sidebar(self) -> str:
        build_description = (
            self._line
            if self._style == "bare"
            else lambda: self._remarks(self._pick(1, 1, 3, 15))
        )
        return self._box(
            "sidebar",
            self._some(
                self._caption,
                lambda: self._links(2, 9),
                build_description,
                self._advert,
                chance=0.6,
            ),
        )

    def _notice(self) -> str:
        inner_html = self._pick(
            self._line(), self._words(8, 40) + ".", self._remarks(1)
        )
        if self._chance(0.2):
            return (
                f"<div {self._pick('hidden', 'style=display:none')}>{inner_html}</div>"
            )
        button = f"<button>{self._words(1, 2)}</button>"
        return self._box(
            "notice",
            inner_html
            + (
                button
                if self._style == "bare"
                else self._pick("", button, self._link(1, 3))
            ),
        )

    def _advert(self) -> str:
        if self._style == "bare":
            return self._box("advert", self._link(3, 10))
        inner_html = self._pick(
            self._link(3, 10), self._words(2, 25) + ".", self._prose(), self._line()
        )
        return self._box(
            "advert",
            inner_html,
            "p" if self._chance(0.15) and "<p>" not in inner_html else None,
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        intro = self._some(self._caption, self._line)
        return self._pick(
            f"<form>{intro}{fields}</form>",
            self._box("form", f"{intro}<form>{fields}</form>", "div"),
        )

    def _byline(self) -> str:
        return self._box(
            "byline",
            self._pick(self._words(2, 8), self._link(1, 3)),
            self._pick("div", "p"),
        )

    def _comments(self) -> str:
        tag = self._pick(
            "div", "div", "li", "article" if self._style == "semantic" else "div"
        )
        opening_tag = (
            f'<{tag} class="comment">'
            if self._style != "bare" and self._chance(0.7)
            else f"<{tag}>"
        )
        has_author = self._style == "bare" or self._chance(0.6)
        comments = ""
        for _ in range(self._pick(1, 2, 3, 7, 7 if self._style == "bare" else 25)):
            author = (
                f"<div>{self._pick(self._link(1, 2), self._words(1, 4))}</div>"
                * has_author
            )
            comments += (
                f"{opening_tag}{author}{self._remarks(self._pick(1, 1, 2))}</{tag}>"
            )
        comments = f"<ol>{comments}</ol>" if tag == "li" else comments
        if not has_author and self._chance(0.4):
            comments = self._remarks(self._pick(1, 4, 25))
        return self._box(
            "comments",
            self._some(self._caption) + comments + self._some(self._form, chance=0.3),
        )

    def _footer(self) -> str:
        copyright_text = (
            self._pick("© ", "© ", "") + self._words(2, 25) + self._pick(".", "")
        )
        return self._box(
            "footer",
            self._some(self._menu, self._line, chance=0.3)
            + self._pick(copyright_text, f"<p>{copyright_text}</p>"),
        )

    def _box(self, cue: str, inner_html: str, tag: str | None = None) -> str:
        if tag is None:
            is_semantic = self._style == "semantic" and self._chance(0.8)
            tag = (
                _SEMANTIC_TAGS.get(cue, self._pick("div", "section"))
                if is_semantic
                else "div"
            )
        omit_class_name = tag not in ("div", "section", "td", "p") and self._chance(0.7)
        class_name = (
            ""
            if self._style == "bare" or omit_class_name
            else self._pick(*CUES[cue].split())
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrapped(self, html: str) -> str:
        while self._chance(0.35):
            tag = self._pick("div", "div", "div", "section", "main", "form", "center")
            html = f'<{tag} class="{self._pick(*_WRAPPER_NAMES)}">{html}</{tag}>'
        return html

    def _links(self, min_words: int, max_words: int) -> str:
        links = [self._link(min_words, max_words) for _ in range(self._pick(2, 3, 6))]
        return self._pick(
            " | ".join(links),
            "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>",
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _caption(self) -> str:
        tag = self._pick("h2", "h3", "h4")
        return f"<{tag}>{self._words(1, 3)}</{tag}>"

    def _line(self) -> str:
        return f"<p>{self._words(3, 14)}{self._pick('.', '')}</p>"

    def _remarks(self, num_paragraphs: int) -> str:
        return "".join(
            f"<p>{self._words(4, self._longest_remark)}.</p>"
            for _ in range(num_paragraphs)
        )

    def _prose(self) -> str:
        return self._words(10, self._pick(30, 80, 200)) + self._pick(".", ".", ".", "")

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self._random.getrandbits(20):x}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
