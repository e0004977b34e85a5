"""Parse HTML into text blocks with shallow text features (Kohlschütter et al., 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags and attribute keywords, grouped by their role in text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
HEADING_LEVELS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
AD_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "alert announcement aside banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup recommended related replies reply respond responses search share sharing side sidebar "
    "signup social subscribe toolbar topbar widget".split()
)

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "in_furniture",
    "region",
)
# An element containing the title and at least this fraction of the page's words is a page wrapper.
WRAPPER_SHARE_THRESHOLD = 0.5

NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
DECIMAL_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def extract_text_blocks(html: str) -> list[tuple[str, list[float]]]:
    """Return a page's visible blocks in document order, as (text, ``FEATURES`` values) pairs.

    ``region`` is 1 inside the main content, -1 outside it, and 0 on a flat page with no content
    container. The main content is the article or main element, falling back to the container with
    the most non-link text.
    """
    parser = _BlockParser()
    # HTMLParser rejects marked sections and overlong numeric references, which browsers tolerate.
    parser.feed(DECIMAL_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    blocks = parser.blocks
    _mark_boilerplate(parser.elements, blocks)
    containers = _find_semantic_containers(parser.elements) or _find_densest_containers(
        parser.elements, blocks
    )
    _mark_regions(parser.elements, containers)

    features = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    return [
        (block.text, [*current, *previous, *following, *block.element.context()])
        for block, previous, current, following in zip(
            blocks, features, features[1:], features[2:]
        )
    ]


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    unseen: bool = False
    in_link: bool = False
    in_furniture: bool = False
    is_main: bool = False
    is_header: bool = False
    in_story: bool = False
    holds_title: bool = False
    heads_story: bool = False
    css_class: str | None = None
    words: int = 0
    region: int = 0

    def context(self) -> tuple[float, ...]:
        return HEADING_LEVELS.get(self.tag, 0), int(self.in_furniture), self.region


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


class _BlockParser(HTMLParser):
    """Collects text blocks and their enclosing elements, auto-closing tags as a browser would."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = _Element("")
        self._current.block = self._current
        self.elements = [self._current]
        self.blocks = []
        self._open = Counter()
        self._pieces, self._linked = [], []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            enclosing_tag = self._current.block.tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in SIBLING_CLOSED_TAGS
            ):
                if self._current.unseen == self._current.block.unseen:
                    self.handle_endtag(enclosing_tag)
            self._end_block()
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self._line_break()
        if tag not in VOID_TAGS:
            self._current = _build_element(
                tag, dict(attrs), self._current, self._open["article"] > 0
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            element = self._current
            if element.tag in BLOCK_TAGS:
                self._end_block()
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            if self._current.in_link:
                self._linked.append(data)
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        super().close()
        while self._current.unseen:
            self._current = self._current.parent
        self._end_block()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._current.unseen or not self._pieces:
            return
        if words := "".join(self._pieces).split():
            link_density = min(len(" ".join(self._linked).split()) / len(words), 1)
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, self._current.block)
            )
        self._pieces, self._linked = [], []


def _build_element(
    tag: str, attributes: dict, parent: _Element, in_article: bool
) -> _Element:
    element = _Element(tag, parent, parent.block, parent.unseen or tag in NON_TEXT_TAGS)
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.is_main = tag == "main" or attributes.get("role") == "main"
    element.in_story = parent.in_story or element.is_main or tag == "article"
    element.holds_title = element.is_main or tag == "h1"
    keywords = set()
    if attributes:
        attribute_text = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        )
        keywords = {word.lower() for word in NAME_TOKEN_PATTERN.findall(attribute_text)}
        element.unseen |= "hidden" in attributes
        element.unseen |= bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    if tag in BLOCK_TAGS:
        element.block, element.css_class = element, attributes.get("class")
        element.is_header = tag == "header" or "header" in keywords
        # Treat a nested article as a reader comment.
        element.in_furniture = tag in BOILERPLATE_TAGS or (
            tag == "article" and in_article
        )
        element.in_furniture |= tag not in ("html", "body") and bool(
            keywords & BOILERPLATE_KEYWORDS
        )
    else:
        element.unseen |= bool(keywords & AD_KEYWORDS)
    return element


def _mark_boilerplate(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate the boilerplate flag (``in_furniture``) from elements to their descendants.

    Page wrappers that only look like boilerplate by name are exempt, as is the title in an
    article's header.
    """
    for block in blocks:
        block.element.words += block.words
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.holds_title |= element.holds_title
    for element in elements[1:]:
        is_large = element.words >= WRAPPER_SHARE_THRESHOLD * elements[0].words
        is_wrapper = element.holds_title and (
            is_large or element.tag in ("article", "main")
        )
        is_boilerplate = element.in_furniture and (
            element.tag == "header" or not is_wrapper
        )
        parent_is_boilerplate = element.parent.in_furniture
        is_article_header = (
            element.is_header and element.in_story and not parent_is_boilerplate
        )
        element.heads_story = element.parent.heads_story or is_article_header
        is_title = element.tag == "h1" and element.heads_story
        element.in_furniture = (
            parent_is_boilerplate or is_boilerplate
        ) and not is_title


def _find_semantic_containers(elements: list[_Element]) -> set[_Element]:
    candidates = [
        element for element in elements if element.words and not element.in_furniture
    ]
    articles = {element for element in candidates if element.tag == "article"}
    titled_articles = {article for article in articles if article.holds_title}
    return (
        titled_articles
        or articles
        or {element for element in candidates if element.is_main}
    )


def _find_densest_containers(
    elements: list[_Element], blocks: list[_Block]
) -> set[_Element]:
    """Find the container with the most non-link words, plus its siblings of the same CSS class.

    Words in children count at full weight and words in grandchildren at half weight.
    """
    block_counts = Counter(block.element for block in blocks)
    scores = Counter()
    for block in blocks:
        if not block.element.in_furniture:
            container = (
                block.element
                if block_counts[block.element] > 1
                else block.element.parent
            )
            container = container or block.element
            non_link_words = block.words * (1 - block.link_density)
            scores[container] += non_link_words
            scores[container.parent or container] += non_link_words / 2
    densest = max(scores, key=scores.get, default=elements[0])

    def is_content_container(element: _Element) -> bool:
        """Also match siblings of the same CSS class, as an article may be split across them."""
        is_matching_sibling = (
            element.parent is densest.parent and element.css_class == densest.css_class
        )
        return element is densest or (is_matching_sibling and bool(element.css_class))

    containers = set(filter(is_content_container, elements))
    covers_page = sum(candidate.words for candidate in containers) == elements[0].words
    # Containers covering the whole page count as the article unless it has unflagged navigation.
    has_unflagged_links = any(
        b.link_density == 1 and not b.element.in_furniture for b in blocks
    )
    return set() if covers_page and has_unflagged_links else containers


def _mark_regions(elements: list[_Element], containers: set[_Element]) -> None:
    for element in elements if containers else ():
        parent_region = element.parent.region if element.parent else -1
        element.region = 1 if element in containers else parent_region
