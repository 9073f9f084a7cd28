"""Classifies HTML elements as boilerplate or article content by combining markup hints with text statistics."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from newsloom.llm.html_blocks import Block, Element
from newsloom.llm.html_names import ARTICLE_TAGS, BoilerplateLevel


@dataclass
class Contents:
    """Content statistics for an element. ``body`` counts the characters outside headings and link lists."""

    body: int = 0
    sentences: int = 0
    prose: int = 0
    headings: int = 0
    headlines: int = 0
    articles: int = 0
    titled_articles: int = 0

    def add(self, other: "Contents") -> None:
        for name, count in vars(other).items():
            if count:
                setattr(self, name, getattr(self, name) + count)


def classify_elements(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    block_stats: Sequence[Contents],
) -> None:
    """Set ``is_furniture`` (boilerplate) and ``in_article`` on ``elements``, using the statistics of each block.

    The higher an element's boilerplate level, the more it must contain to count as content: a sentence, a block of
    prose, most of the page's text, or most of the text plus the headline. An element marked as an article only by its
    names must contain the headline, if there is one.
    """
    totals = _aggregate_contents(elements, blocks, block_stats)
    # Exclude comments when measuring the share of page text, and likely boilerplate when looking for competing content.
    non_genre, trusted = (
        _aggregate_contents(elements, blocks, block_stats, cutoff)
        for cutoff in (BoilerplateLevel.GENRE, BoilerplateLevel.PLACE)
    )
    page_total, page_non_genre, page_trusted = (
        by_element[elements[0]] for by_element in (totals, non_genre, trusted)
    )

    def is_content(element: Element) -> bool:
        stats = totals[element]
        level = element.markup.doubt
        if _is_article_header(element):
            level = BoilerplateLevel.WORD
        elif _is_single_comment(element, totals):
            level = max(level, BoilerplateLevel.PLACE)
        if not level or (
            0 < stats.titled_articles == page_total.titled_articles
            and element.tag != "aside"
        ):
            return True
        if level <= BoilerplateLevel.CONTROL:
            return bool(
                stats.sentences if level == BoilerplateLevel.WORD else stats.prose
            )
        if level == BoilerplateLevel.GENRE:
            return stats.headlines > 0 and 2 * stats.body > page_total.body
        stats = non_genre[element]
        has_other_content = page_trusted.prose or (
            page_trusted.articles and not element.parent.in_article
        )
        return 2 * stats.body > page_non_genre.body and bool(
            stats.sentences
            and (stats.headlines or stats.articles or not has_other_content)
        )

    for element in filter(totals.__contains__, elements[1:]):
        parent = element.parent
        is_article_title = element.is_heading and _in_article_header(element)
        element.is_furniture = not is_article_title and (
            parent.is_furniture or not is_content(element)
        )
        is_plausible_article = (
            totals[element].articles
            or totals[element].headlines
            or not page_trusted.headlines
        )
        element.in_article = parent.in_article or (
            element.markup.is_article and bool(is_plausible_article)
        )


def _aggregate_contents(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    block_stats: Sequence[Contents],
    cutoff: BoilerplateLevel | None = None,
) -> dict[Element, Contents]:
    """Roll up statistics for each element with text, excluding subtrees whose boilerplate level reaches ``cutoff``."""
    totals = defaultdict(Contents, {elements[0]: Contents()})
    for block, stats in zip(blocks, block_stats):
        totals[block.element].add(stats)
    for element in filter(totals.__contains__, reversed(elements[1:])):
        stats = totals[element]
        parent_stats = totals[element.parent]
        if element.tag in ARTICLE_TAGS:
            stats.articles, stats.titled_articles = (
                stats.articles + 1,
                stats.titled_articles + (stats.headlines > 0),
            )
        if cutoff is None or element.markup.doubt < cutoff:
            parent_stats.add(stats)
    return totals


def _is_article_header(element: Element) -> bool:
    return element.markup.is_header and element.parent.in_article


def _in_article_header(heading: Element) -> bool:
    """Check whether ``heading`` is in an article header whose parent is not boilerplate.

    The title is main content even when the rest of the header, such as the byline, is not.
    """
    header = heading.header
    return (
        header is not None
        and _is_article_header(header)
        and not header.parent.is_furniture
    )


def _is_single_comment(element: Element, totals: dict[Element, Contents]) -> bool:
    """Check whether ``element`` is the only nested article and sits in a section without headings.

    Nested articles are normally entries of the outer article, but this pattern suggests a comment.
    """
    is_nested_in_section = (
        element.tag == "article"
        and element.story is not None
        and element.parent.tag == "section"
    )
    return (
        is_nested_in_section
        and totals[element.story].articles == 2
        and not totals[element.parent].headings
    )
