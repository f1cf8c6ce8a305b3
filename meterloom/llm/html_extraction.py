"""Extract the main text of web pages by scoring the DOM tree.

Elements that the markup identifies as boilerplate are excluded. Each remaining paragraph is scored by length
and comma count, and its score propagates to its ancestors with a decaying weight. A container's score is
discounted by its link density. The top-scoring container is selected, along with siblings that continue its text.

Pages are processed independently, so the operator runs in a single pass without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from itertools import filterfalse, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meterloom.llm.arrays import decode_strings
from meterloom.llm.html_tree import Element, Page

# Tags, ARIA roles and class/id keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_COMMENT_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs consent
    cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice overlay pager
    pagination popup promo recommended related share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget widgets""".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | frozenset("body content main text".split())

_CONTENT_TAGS = frozenset({"article", "main"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_GROUPING_TAGS = frozenset("div dl ol section table ul".split())

# A class such as "has-sidebar" or "tag-social" describes the page or its topic, not the element's own purpose.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|(?<!\S)\S+[-_](?:enabled|disabled|free)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_SINGLE_BLOCK_RATIO = 0.7
_PAGE_FORM_SHARE, _PAGE_FORM_PARAGRAPHS = 0.9, 3
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


class _Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        """Content score: up to 1 for the first 25 characters, 1 per comma, and 1 per 100 characters (at most 3)."""
        length = len(self.text)
        return (
            min(length / 25, 1)
            + sum(map(self.text.count, ",，、،"))
            + min(length // 100, 3)
        )


def _get_class_id_words(element: Element) -> set[str]:
    """Return the words in an element's class and id, ignoring top-level elements, where they describe the page."""
    if not element.attributes or element.tag in ("html", "body", "main"):
        return set()
    class_and_id = _MODIFIER_CLASS.sub(
        "", f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    )
    return {word.lower() for word in _NAME_WORD.findall(class_and_id)}


def _is_marked_as_content(element: Element) -> bool:
    has_content_role = (
        element.tag in _CONTENT_TAGS or element.attributes.get("role") in _CONTENT_TAGS
    )
    return has_content_role or bool(_get_class_id_words(element) & _CONTENT_NAMES)


def _is_explicit_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in _BOILERPLATE_TAGS or bool(
        attributes
        and element.tag not in ("html", "body")
        and (
            attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    )


def _with_descendants(page: Page, elements: Iterable[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _subtree_totals(
    page: Page, counts: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    totals = dict.fromkeys(page.elements, 0)
    for element, count in counts:
        totals[element] += count
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _find_page_headers(page: Page, keywords: dict[Element, set[str]]) -> set[Element]:
    """Return site-level headers. Article headers are excluded because they contain the article's headline."""
    in_article = _with_descendants(
        page, (element for element in keywords if element.tag in _CONTENT_TAGS)
    )
    headers = (
        element
        for element, words in keywords.items()
        if element.tag == "header" or "header" in words
    )
    return {
        header
        for header in headers
        if header not in in_article
        and not (keywords[header] | keywords[header.parent]) & _ARTICLE_NAMES
    }


def _find_content_landmarks(
    page: Page,
    keywords: dict[Element, set[str]],
    boilerplate_candidates: set[Element],
    headers: set[Element],
) -> list[Element]:
    """Return the elements that best indicate the article's location. A site header's headline is the last resort."""
    landmarks = [element for element in keywords if element.tag in ("main", "h1")]
    in_header = _with_descendants(page, headers)
    if strong_landmarks := [
        element
        for element in landmarks
        if element.tag == "main" or element not in in_header
    ]:
        return strong_landmarks
    comments = _with_descendants(
        page,
        (
            element
            for element in boilerplate_candidates
            if keywords[element] & _COMMENT_NAMES
        ),
    )
    excluded = comments | {
        element for element in boilerplate_candidates if element.tag != "article"
    }
    return [
        element
        for element in keywords
        if _is_marked_as_content(element) and element not in excluded
    ] or landmarks


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements to exclude from the article.

    Forms and elements with boilerplate class/id keywords are only candidates: they are retained if they contain
    a content landmark and most of the text. A form that wraps a whole page of paragraphs is also retained.
    """
    explicit_boilerplate = _with_descendants(
        page, filter(_is_explicit_boilerplate, page.elements)
    )
    keywords = {
        element: _get_class_id_words(element)
        for element in page.elements
        if element not in explicit_boilerplate
    }
    headers = _find_page_headers(page, keywords)
    candidates = headers | {
        element
        for element in keywords
        if element.tag == "form" or keywords[element] & _BOILERPLATE_NAMES
    }
    landmark_counts = _subtree_totals(
        page,
        (
            (element, 1)
            for element in _find_content_landmarks(page, keywords, candidates, headers)
        ),
    )
    paragraph_counts = _subtree_totals(
        page, ((element, 1) for element in keywords if element.tag == "p")
    )
    runs = (run for block in page.blocks for run in block)
    char_counts = _subtree_totals(
        page,
        ((element, len(text.strip())) for element, text in runs if element in keywords),
    )

    def wraps_article(candidate: Element) -> bool:
        text_ratio = char_counts[candidate] / max(char_counts[page.elements[0]], 1)
        if (
            candidate.tag == "form"
            and text_ratio > _PAGE_FORM_SHARE
            and paragraph_counts[candidate] >= _PAGE_FORM_PARAGRAPHS
        ):
            return True
        return (
            candidate.tag != "header"
            and landmark_counts[candidate] > 0
            and text_ratio > 1 / 2
        )

    return explicit_boilerplate | _with_descendants(
        page, filterfalse(wraps_article, candidates)
    )


def _extract_paragraphs(page: Page) -> list[_Paragraph]:
    boilerplate = _find_boilerplate(page)
    paragraphs = []
    for block in page.blocks:
        runs = [
            (element, text) for element, text in block if element not in boilerplate
        ]
        if block_text := " ".join("".join(text for _, text in runs).split()):
            link_chars = sum(
                len(" ".join(text.split())) for element, text in runs if element.in_link
            )
            paragraphs.append(_Paragraph(runs[0][0].block, block_text, link_chars))
    return paragraphs


class _ScoredTree:
    """Paragraph scores, text lengths and link text lengths, aggregated per element of a page."""

    def __init__(self, page: Page, paragraphs: list[_Paragraph]):
        self.page = page
        self.chars = _subtree_totals(
            page, ((paragraph.element, len(paragraph.text)) for paragraph in paragraphs)
        )
        self.link_chars = _subtree_totals(
            page,
            ((paragraph.element, paragraph.link_chars) for paragraph in paragraphs),
        )
        self.points = Counter()
        self.own_points = Counter()
        self.own_chars = Counter()
        self.headed = set()
        for paragraph in paragraphs:
            container = self._container(paragraph)
            self.own_points[container] += paragraph.points
            self.own_chars[container] += len(paragraph.text)
            if paragraph.element.tag == "h1":
                self.headed.add(container)
        for container, points in self.own_points.items():
            for ancestor, weight in zip(container.lineage(), _ANCESTOR_WEIGHTS):
                self.points[ancestor] += points * weight

    def _container(self, paragraph: _Paragraph) -> Element:
        element = paragraph.element
        is_paragraph_wrapper = self.chars[element] == len(
            paragraph.text
        ) and not _is_marked_as_content(element)
        return (
            element.parent
            if element.parent
            and (element.tag in _PARAGRAPH_TAGS or is_paragraph_wrapper)
            else element
        )

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        """Return an element's score, discounted by link density. Paragraphs in the headline's container count twice."""
        bonus = _CONTENT_BONUS * _is_marked_as_content(element) + self.own_points[
            element
        ] * (element in self.headed)
        return (self.points[element] + bonus) * (1 - self.link_density(element))

    def best_container(self) -> Element:
        """Return the top-scoring container, expanded to its enclosing article or to wrappers that add no text."""
        best = max(self.points, key=self.score)
        if article := next(
            (element for element in best.lineage() if element.tag == "article"), None
        ):
            return article
        while (
            best.tag != "main"
            and best.parent
            and self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        return best

    @cached_property
    def in_one_piece(self) -> set[Element]:
        """The elements with most of their text in one container, unlike a list of comments or teasers."""
        return {
            ancestor
            for container, char_count in self.own_chars.items()
            for ancestor in islice(container.lineage(), len(_ANCESTOR_WEIGHTS))
            if char_count > _SINGLE_BLOCK_RATIO * self.chars[ancestor]
        }

    def continues(self, best: Element, sibling: Element) -> bool:
        """Return whether ``sibling`` continues the text of ``best``.

        An article or main element is considered self-contained, so only a matching, high-scoring sibling extends it.
        """
        if self.link_density(sibling) >= _PROSE_LINK_DENSITY:
            return False
        threshold = max(_SIBLING_POINTS, _SIBLING_SHARE * self.points[best])
        is_strong_candidate = (
            self.points[sibling] >= threshold and sibling in self.in_one_piece
        )
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        if best.tag in _CONTENT_TAGS:
            return same_tag_and_class and is_strong_candidate
        is_headline = (
            sibling in self.headed
            and best.parent is not None
            and _is_marked_as_content(best.parent)
        )
        is_matching_section = same_tag_and_class and (
            best.tag == "section" or "class" in best.attributes
        )
        return (
            is_strong_candidate
            or is_matching_section
            or is_headline
            or sibling.tag in _PARAGRAPH_TAGS
        )

    def article(self) -> set[Element]:
        """Return the elements in the best container and the siblings that continue it, excluding link lists."""
        best = self.best_container()
        siblings = (
            element for element in self.page.elements if element.parent is best.parent
        )
        selected = _with_descendants(
            self.page,
            [best, *(sibling for sibling in siblings if self.continues(best, sibling))],
        )
        groups = (
            element
            for element in selected
            if element is not best and element.tag in _GROUPING_TAGS
        )
        menus = (
            element
            for element in groups
            if self.link_density(element) > _MENU_LINK_DENSITY
        )
        return selected - _with_descendants(self.page, menus)


def main_text(html: str) -> str:
    """Return a page's main text as whitespace-normalised blocks in document order, separated by blank lines."""
    page = Page(html.removeprefix("\ufeff"))
    paragraphs = _extract_paragraphs(page)
    if not paragraphs:
        return ""
    article_elements = _ScoredTree(page, paragraphs).article()
    selected = [
        paragraph for paragraph in paragraphs if paragraph.element in article_elements
    ]
    has_prose = any(
        paragraph.link_chars <= _MENU_LINK_DENSITY * len(paragraph.text)
        for paragraph in selected
    )
    return "\n\n".join(paragraph.text for paragraph in selected) if has_prose else ""


def _extract_main_text_batch(html: pa.Array) -> pa.Array:
    return pa.array(map(main_text, decode_strings(html)), pa.string())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main text.

    Null, empty and boilerplate-only pages produce an empty string. Pages are parsed in full regardless of length
    or nesting depth, and duplicate rows are preserved. Score ties are resolved in favour of the first container.
    """
    return pages.withColumn("text", arrow_udf(_extract_main_text_batch, "string")(html))
