"""A small synthetic training set for the block classifier, for use when no better labelled data is available.

Each page has random words in the usual sections of a site. A section is marked by its HTML element, by a class name, or
not at all, and some pages have no containers either. The tree therefore learns to use markup hints when present, and
otherwise to fall back on the word and link features of a block and its neighbours.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The HTML element and the class name that can mark each section.
_SECTION_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ('div role="alert"', "cookie-notice"),
    "advert": ('div class="ad"', "sponsored"),
    "main": ("main", "page"),
    "article": ("article", "post-content"),
    "sidebar": ("aside", "sidebar"),
    "comments": ('section id="comments"', "comment-list"),
    "footer": ("footer", "footer"),
}


def generate_labelled_pages(
    spark: SparkSession, count: int = 600, seed: int = 0
) -> DataFrame:
    """Generate rows of `html` and `main_blocks` (the article's block texts, in page order)."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_PageGenerator(rng).row() for _ in range(count)])
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choices(
            ["elements", "classes", "bare", "flat"], [4, 4, 3, 1]
        )[0]
        self._marked = self._style in ("elements", "classes")
        self._main_blocks: list[str] = []

    def row(self) -> dict:
        top = [
            self._part(
                "header", f"<h2>{self._words(1, 4)}</h2><p>{self._words(3, 9)}</p>", 0.6
            ),
            self._part("menu", self._links(1, 2), 0.9),
            self._part(
                "notice", f"<p>{self._words(8, 35)} {self._link(1, 3)}</p>", 0.4
            ),
            self._part("advert", self._words(3, 25), 0.5),
        ]
        comments = self._part(
            "comments", self._comments(), 0.4 if self._style != "flat" else 0
        )
        middle = self._part("main", self._part("article", self._article()) + comments)
        bottom = [
            self._part(
                "sidebar",
                f"<h3>{self._words(1, 3)}</h3><p>{self._words(5, 30)}</p>{self._links(3, 9)}",
                0.5,
            ),
            f"<form><p>{self._words(3, 15)}</p><input name=email></form>"
            * (self._chance.random() < 0.3),
            self._part(
                "footer",
                f"<p>&copy; {self._words(3, 30)}</p><p>{self._link(1, 2)}</p>",
                0.9,
            ),
        ]
        return {
            "html": f"<html><body>{''.join([*top, middle, *bottom])}</body>",
            "main_blocks": self._main_blocks,
        }

    def _article(self) -> str:
        title = self._content("h1" if self._chance.random() < 0.85 else "h2", 1, 14)
        if self._style == "elements" and self._chance.random() < 0.3:
            title = f"<header>{title}<p>{self._words(2, 8)}</p></header>"
        factory_weights = {
            lambda: self._content("p", 15, 160): 8,
            lambda: self._content("p", 1, 15): 4,
            lambda: self._content(
                "p", 4, 40, linked=self._chance.uniform(0.05, 0.6)
            ): 3,
            lambda: self._content("h2", 1, 8): 1,
            lambda: f"<ul>{self._content('li', 1, 15)}{self._content('li', 1, 15)}</ul>": self._marked,
            lambda: f"<blockquote>{self._content('p', 10, 80)}</blockquote>": 0.5,
            lambda: f'<div class="advert">{self._words(3, 25)}</div>': 0.5,
            lambda: f"<aside><p>{self._words(3, 90)}</p></aside>": 0.5 * self._marked,
            lambda: f'<div class="comments">{self._comments()}</div>': 0.3
            * self._marked,
            lambda: f"<p>{self._link(2, 9)}</p>": 0.3,
            lambda: self._links(2, 9): 0.3,
        }
        count = self._chance.randint(0 if self._marked else 3, 12)
        wrapper = self._chance.choice(["{}", "{}", "<div>{}</div>"])
        factories = self._chance.choices(
            list(factory_weights), list(factory_weights.values()), k=count
        )
        body = "".join(wrapper.format(factory()) for factory in factories)
        return title + (
            f"<div>{body}</div>"
            if self._style != "flat" and self._chance.random() < 0.3
            else body
        )

    def _comments(self) -> str:
        """Generate comments with the author either in a separate block or at the start of the comment."""
        template = self._chance.choice(
            ["<div><div>{} {}</div><p>{}</p></div>", "<div><p>{} {}: {}</p></div>"]
        )
        return "".join(
            template.format(self._link(1, 2), self._words(1, 3), self._words(3, 70))
            for _ in range(self._chance.randint(1, 8))
        )

    def _content(
        self, tag: str, min_words: int, max_words: int, linked: float = 0
    ) -> str:
        self._main_blocks.append(self._words(min_words, max_words))
        words = self._main_blocks[-1].split()
        n_linked = int(linked * len(words))
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def _part(self, name: str, content: str, probability: float = 1) -> str:
        if self._chance.random() > probability:
            return ""
        if self._style == "flat":
            return f"{content}<hr>"
        element, class_name = _SECTION_MARKUP[name]
        if self._style == "bare" or name != "article" and self._chance.random() < 0.15:
            element = "div"
        elif self._style == "classes":
            element = f'div class="{class_name}"'
        return f"<{element}>{content}</{element.split()[0]}>"

    def _links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(min_words, max_words)}</li>' for _ in range(self._chance.randint(2, 7)))}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=5))
            for _ in range(count)
        )
