"""Extract the main text of web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and scores propagate to ancestors with decreasing weight. Each
element's score is discounted by its link density. The article is the top-scoring container plus any siblings that
appear to continue it. Pages are processed within their input partition, with no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.html_tree import BOILERPLATE_WORDS, HEADING_TAGS, Block, Element, Page
from vacantia.llm.rows import with_struct_fields
from vacantia.llm.words import map_texts

# Fraction of a paragraph's points added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

_MIN_SIBLING_SCORE = 10
_MIN_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINK_DENSITY = 0.3
_LINK_LIST_DENSITY = 0.7

# Paragraph tags hold a single paragraph. Prose tags hold part of an article but never a whole one.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)

# Class or id keywords that indicate main content.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Headings that start a comments or related-articles section, regardless of the section's markup.
_BOILERPLATE_HEADING = re.compile(
    r"((\d+|reader|user) (comments?|responses?|replies)|comments|(leave|add|post) a (comment|reply)"
    r"|related (articles|posts|stories)|most (read|popular)|you m(ay|ight) also like)( \(\d+\))?:?",
    re.IGNORECASE,
)


def _link_density(element: Element) -> float:
    return element.link_chars / element.chars if element.chars else 0.0


def _is_article(element: Element) -> bool:
    return element.tag == "article" or {"article", "body"} <= element.names


def _ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _find_boilerplate_by_heading(blocks: list[Block]) -> set[Element]:
    """Find elements that start with a heading such as "3 Comments", unless it is the first text on the page."""
    visited, boilerplate = set(), set()
    for text, _, element in blocks:
        is_boilerplate = (
            bool(visited)
            and element.tag in HEADING_TAGS - {"h1"}
            and _BOILERPLATE_HEADING.fullmatch(text)
        )
        while element and element not in visited:
            visited.add(element)
            if is_boilerplate:
                boilerplate.add(element)
            element = element.parent
    return boilerplate


def _remove_boilerplate(page: Page) -> list[Block]:
    """Return the blocks that are not inside a boilerplate element.

    Page wrappers are exempt: ancestors of ``main``, elements containing the headline and most of the text, and
    plain forms enclosing the content and most of the text, which some web frameworks generate.
    """
    chars = Counter()
    for block in page.blocks:
        chars[block.owner] += len(block.text)
    for element in reversed(page.elements):
        chars[element.parent] += chars[element]
    main_ancestors = _ancestors(
        element for element in page.elements if element.tag == "main"
    )
    headline_ancestors = _ancestors(
        element for element in page.elements if element.tag == "h1"
    )
    content_ancestors = _ancestors(
        e
        for e in page.elements
        if _is_article(e) or e.names & _CONTENT_WORDS - {"text"}
    )

    def is_page_wrapper(element: Element) -> bool:
        has_headline = element.tag != "header" and element in headline_ancestors
        is_page_form = (
            element.tag == "form"
            and element in content_ancestors
            and not element.names & BOILERPLATE_WORDS
        )
        return (
            element in main_ancestors
            or (has_headline or is_page_form)
            and 2 * chars[element] > chars[None]
        )

    boilerplate = set()
    flagged = _find_boilerplate_by_heading(page.blocks)
    for element in page.elements:
        if (
            element.parent in boilerplate
            or (element.furniture or element in flagged)
            and not is_page_wrapper(element)
        ):
            boilerplate.add(element)
    return [block for block in page.blocks if block.owner not in boilerplate]


def _score_elements(elements: list[Element], blocks: list[Block]) -> None:
    containers = {element.parent for element in elements}
    for text, link_chars, owner in blocks:
        points = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",，、،"))
        )
        owner.chars += len(text)
        owner.link_chars += link_chars
        owner.heading_chars += len(text) * (owner.tag in HEADING_TAGS)
        owner.points += points
        is_paragraph_div = (
            owner.tag == "div"
            and owner not in containers
            and not owner.names & _CONTENT_WORDS
        )
        ancestor = (
            owner.parent if is_paragraph_div or owner.tag in _PARAGRAPH_TAGS else owner
        )
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.score += weight * points
            if not (ancestor := ancestor.parent):
                break

    for element in reversed(elements):
        boost = (
            3
            if _is_article(element) or element.tag == "main"
            else 1.5 if element.names & _CONTENT_WORDS else 1
        )
        element.score *= boost * (1 - _link_density(element))
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.heading_chars += element.heading_chars
            parent.points += element.points


def _find_complete_article_elements(elements: list[Element]) -> set[Element]:
    """Find articles with a headline and at least as much body text as heading text, plus their descendants."""
    # Skip headlines that are entirely links, since they are teasers for other pages.
    headline_ancestors = _ancestors(
        e for e in elements if e.tag == "h1" and e.link_chars < e.chars
    )
    article_elements = set()
    for element in elements:
        complete = (
            _is_article(element)
            and element in headline_ancestors
            and element.chars >= 2 * element.heading_chars
        )
        if (
            element.parent in article_elements
            or complete
            and _link_density(element) <= _MAX_SIBLING_LINK_DENSITY
        ):
            article_elements.add(element)
    return article_elements


def _best_container(elements: list[Element], preferred: set[Element]) -> Element:
    """Select the top-scoring element, from ``preferred`` if any, and expand to its article, list or wrapper."""
    best = ancestor = max(
        elements, key=lambda element: (element in preferred, element.score)
    )
    while ancestor and not _is_article(ancestor):
        ancestor = ancestor.parent
    best = ancestor or best
    while best.parent and (
        best.tag in _PROSE_TAGS
        or best.parent.tag == "article"
        and best.tag != "article"
    ):
        best = best.parent
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    return best


def _expand_to_siblings(
    best: Element, elements: list[Element], complete: bool
) -> set[Element]:
    """Return ``best`` and the siblings that score highly, share its styling, are prose, or head a selected element.

    If the article is ``complete``, a high score alone does not qualify a sibling, since comments also score highly.
    """
    selected, next_is_selected = set(), False
    for sibling in reversed(
        [
            element
            for element in elements
            if element.parent is best.parent and element.chars
        ]
    ):
        if sibling.heading_chars == sibling.chars:
            is_candidate = next_is_selected
        else:
            high_score = not complete and sibling.points >= max(
                _MIN_SIBLING_SCORE, _MIN_SIBLING_SCORE_RATIO * best.points
            )
            same_style = (sibling.tag, sibling.css_class) == (best.tag, best.css_class)
            is_prose = sibling.tag in _PROSE_TAGS and best.tag not in (
                "article",
                "main",
            )
            is_candidate = (
                high_score
                or is_prose
                or same_style
                and bool(best.css_class or best.tag == "section")
            )
        next_is_selected = (
            sibling is best
            or is_candidate
            and _link_density(sibling) <= _MAX_SIBLING_LINK_DENSITY
        )
        if next_is_selected:
            selected.add(sibling)
    return selected


def main_text(html: str) -> str:
    """Extract the article text from one page, with blocks separated by blank lines."""
    page = Page(html)
    blocks = _remove_boilerplate(page)
    _score_elements(page.elements, blocks)
    article_elements = _find_complete_article_elements(page.elements)
    best = _best_container(page.elements, article_elements)
    if _link_density(best) > _LINK_LIST_DENSITY and not _is_article(best):
        return ""
    selected = _expand_to_siblings(best, page.elements, bool(article_elements))
    for element in page.elements:
        is_link_list = (
            element.tag in ("div", "ol", "section", "ul")
            and _link_density(element) > _LINK_LIST_DENSITY
        )
        if element.parent in selected and not is_link_list:
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.owner in selected)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from each page's ``html``, and ``n_chars``, its length in code points.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and reader
    comments are removed. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined in document order with blank lines. Ties between containers go to the first one.

    Rows are processed independently and without truncation, so duplicate rows get identical results and empty input
    returns no rows. Malformed markup is parsed on a best-effort basis. Null or empty HTML, or a page with no article,
    yields an empty string. Existing ``text`` and ``n_chars`` columns are overwritten; other columns pass through,
    including nulls.
    """
    text = map_texts(
        lambda chunk: pa.array(map(main_text, chunk.to_pylist())), "string", "html"
    )
    return with_struct_fields(pages, F.struct(text.alias("text"))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
