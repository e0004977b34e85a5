"""Synthetic training data: pages in common layouts, each labelled with its ground-truth article.

The classifier ignores word content, so the text is numbered placeholders. Only what affects its
features varies: block lengths, links, block order, and how semantic the markup is.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from hazeline.session import create_small_df

# How a layout marks up its regions: HTML5 semantic elements, descriptive class names, divs with
# opaque class names, or no containers at all.
MARKUP_STYLES = ("elements", "elements", "classes", "boxes", "flat")
REGION_ELEMENTS = {
    "header": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "newsletter": "form",
    "footer": "footer",
}


def generate_labelled_pages(
    spark: SparkSession, count: int = 250, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with ``html`` and a ground-truth ``article``, one block per line."""
    rng = random.Random(seed)
    pages = [
        _SyntheticPage(rng, MARKUP_STYLES[i % len(MARKUP_STYLES)]).build()
        for i in range(count)
    ]
    return create_small_df(spark, pages, "html STRING, article STRING")


class _SyntheticPage:
    def __init__(self, rng: random.Random, markup_style: str):
        self._random = rng
        self._markup = markup_style
        self._is_telling = markup_style in ("elements", "classes")
        self._article = []

    def build(self) -> tuple[str, str]:
        """Return the page's HTML and its ground-truth article text."""
        tag = self._random.choice(("h1", "div"))
        banner = (
            f"<{tag}>{self._random.choice((self._link, self._words))(1, 3)}</{tag}>"
        )
        top_regions = [
            self._maybe(
                0.6,
                self._region("header", banner + self._maybe(0.5, self._plain(2, 9))),
            ),
            self._maybe(0.9, self._region("menu", self._links(1, 2))),
            self._maybe(0.4, self._region("cookie-notice", self._with_link(8, 35))),
            self._maybe(0.5, self._advert()),
            self._maybe(0.2, self._sidebar()),
        ]
        bottom_regions = [
            self._maybe(0.4, self._comments()),
            self._maybe(0.4, self._sidebar()),
            self._maybe(0.3, self._region("newsletter", self._plain(4, 18))),
            self._maybe(0.2, f"<div>{self._links(3, 9)}</div>"),
            self._maybe(
                0.9, self._region("footer", self._plain(3, 18) + self._with_link(1, 4))
            ),
        ]
        html = f"<html><body>{''.join(top_regions)}{self._story()}{''.join(bottom_regions)}</body></html>"
        return html, "\n".join(
            sorted(self._article, key=lambda text: html.index(text.split()[0]))
        )

    def _story(self) -> str:
        title = self._kept("h1", 1, 14) if self._random.random() < 0.75 else ""
        if self._markup == "elements" and self._random.random() < 0.3:
            title = self._region("header", title + self._with_link(1, 5))
        body = [self._kept("p", 1 if self._markup == "elements" else 25, 90)]
        body += [self._story_part() for _ in range(self._random.randint(0, 10))]
        self._random.shuffle(body)
        if self._is_telling:
            for _ in range(self._random.randint(0, 4)):
                body.insert(self._random.randint(0, len(body)), self._inset())
            body.append(self._maybe(0.3, self._comments()))
        if self._markup == "elements" and self._random.random() < 0.3:
            body[1:] = ["<section>", *body[1:], "</section>"]
        body.append(self._maybe(0.2, self._links(1, 8)))
        if self._random.random() < 0.15 and not title.startswith("<header"):
            return title + self._region("story", "".join(body))
        return self._region("story", title + "".join(body))

    def _story_part(self) -> str:
        sample = self._random.random()
        if sample < 0.1:
            return self._kept("h2", 1, 8) + self._kept("p", 15, 80)
        if sample < 0.2:
            return f"<ul>{''.join(self._kept('li', 1, 15) for _ in range(3))}</ul>"
        if sample < 0.35:
            plain_text = self._words(2, 25)
            link_text = self._words(1, 20)
            self._article.append(f"{plain_text} {link_text}")
            return f'<p>{plain_text} <a href="/">{link_text}</a></p>'
        return self._kept("p", 1, 10) if sample < 0.55 else self._kept("p", 10, 200)

    def _inset(self) -> str:
        """Generate boilerplate to embed in an article, distinguishable only by its markup."""
        name = self._random.choice(("advert", "sidebar", "newsletter", "related"))
        tag = self._random.choice(("h1", "h2", "p"))
        return self._region(
            name, f"<{tag}>{self._words(1, 9)}</{tag}>{self._plain(2, 120)}"
        )

    def _comments(self) -> str:
        count = self._random.randint(1, 3)
        max_words = 25 if self._markup == "flat" else 60
        entries = (
            f"<p>{self._link(1, 2)}</p>{self._plain(3, max_words)}"
            for _ in range(count)
        )
        html = "".join(f"<div>{entry}</div>" for entry in entries)
        return self._region("comments", f"<h3>{self._words(1, 2)}</h3>{html}")

    def _sidebar(self) -> str:
        blurb = self._maybe(0.5, self._plain(8, 25 if self._markup == "flat" else 60))
        html = f"<h3>{self._words(1, 3)}</h3>{blurb}{self._links(2, 8)}"
        use_region_markup = self._markup != "elements" or self._random.random() < 0.6
        return (
            self._region("sidebar", html) if use_region_markup else f"<div>{html}</div>"
        )

    def _advert(self) -> str:
        return self._region(
            "advert", self._random.choice((self._plain, self._with_link))(2, 14)
        )

    def _region(self, name: str, html: str) -> str:
        if self._markup == "elements" and name in REGION_ELEMENTS:
            return f"<{REGION_ELEMENTS[name]}>{html}</{REGION_ELEMENTS[name]}>"
        css_class = name if self._is_telling else f"c{self._random.getrandbits(16)}"
        return (
            html if self._markup == "flat" else f'<div class="{css_class}">{html}</div>'
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        self._article.append(self._words(min_words, max_words))
        return f"<{tag}>{self._article[-1]}</{tag}>"

    def _plain(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._words(min_words, max_words)}</p>"

    def _with_link(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._words(min_words, max_words)} {self._link(1, 4)}</p>"

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}</li>"
            for _ in range(self._random.randint(2, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text that is unique, since blocks are labelled by matching text."""
        return f"w{self._random.getrandbits(32)}" + " w" * (
            self._random.randint(min_words, max_words) - 1
        )

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""
