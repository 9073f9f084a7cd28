"""Extracts the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop-word density. In the second,
ambiguous blocks inherit the label of their nearest labelled neighbours (Pomikálek, "Removing Boilerplate and Duplicate
Content from Web Corpora", 2011). Markup that suggests boilerplate or article content is only a hint: it applies unless
the same three features contradict it.
"""

import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from newsloom.llm.html_blocks import Block, Element, split_blocks
from newsloom.llm.html_evidence import Contents, classify_elements
from newsloom.llm.words import apply_text_udf

STOP_WORD_LANGUAGES = (
    "dutch",
    "english",
    "french",
    "german",
    "italian",
    "portuguese",
    "russian",
    "spanish",
    "turkish",
)

GOOD, BAD, AMBIGUOUS = "good", "bad", "ambiguous"

# Matches whole headings of comment or teaser sections, with an optional count, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? )?comments?|leave a (?:comment|reply)|related (?:articles|posts|stories)|see also"
    r"|(?:leser)?kommentare|ähnliche artikel|commentaires|articles similaires|comentarios|artículos relacionados)"
    r"[\W\d]*|(?:\d+|no|one) (?:comments?|responses?|repl(?:y|ies)|thoughts?)(?:\W*| (?:to|on) [\"“«].*)",
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(r"[.!?…。！？]\W{0,2}$")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    A block is good on its own if it reaches ``good_length`` characters and ``good_stop_density`` without exceeding
    ``good_link_density``. A block that ends in sentence punctuation or reaches ``sentence_length`` characters overrides
    a hint from a single word in a CSS class name.
    """

    good_length: int = 150
    good_stop_density: float = 0.15
    good_link_density: float = 0.25
    bad_link_density: float = 0.6
    sentence_length: int = 50


def extract_main_text(
    pages: DataFrame,
    stop_words: Collection[str] | None = None,
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Add a ``text`` column with the good blocks of the full ``html`` in page order, joined by single spaces.

    ``stop_words`` defaults to Spark's lists for ``STOP_WORD_LANGUAGES``. A page that is null, empty or all boilerplate
    gives an empty string. Malformed HTML is parsed on a best-effort basis. Rows are processed independently, without a
    shuffle. Empty input gives empty output.
    """
    if stop_words is None:
        stop_words = [
            word
            for lang in STOP_WORD_LANGUAGES
            for word in StopWordsRemover.loadDefaultStopWords(lang)
        ]
    extract = partial(_extract, frozenset(stop_words), rules)
    return pages.withColumn(
        "text", apply_text_udf(pages.sparkSession, extract, "string", "html")
    )


def measure_block(
    block: Block, stop_words: Collection[str], rules: BlockRules
) -> Contents:
    """Compute a block's features from its length, stop-word density and link density, ignoring container names."""
    if block.element.is_heading:
        return Contents(headings=1, headlines=block.element.is_headline)
    if block.link_density > rules.bad_link_density:
        return Contents()
    length, is_prose = len(block.text), False
    if length >= rules.good_length and block.link_density <= rules.good_link_density:
        words = [word.strip(string.punctuation) for word in block.text.lower().split()]
        is_prose = sum(
            map(stop_words.__contains__, words)
        ) >= rules.good_stop_density * len(words)
    return Contents(
        length,
        length >= rules.sentence_length or bool(_SENTENCE_END.search(block.text)),
        is_prose,
    )


def classify_block(block: Block, features: Contents, rules: BlockRules) -> str:
    """Return the first-pass label: ``GOOD`` for prose, ``BAD`` for boilerplate and links, otherwise ``AMBIGUOUS``."""
    if block.element.is_furniture or (
        block.link_density > rules.bad_link_density and not block.element.is_headline
    ):
        return BAD
    if len(block.text) < rules.good_length and not (
        block.element.in_article or block.element.is_headline
    ):
        return (
            BAD
            if block.link_density > rules.good_link_density or "©" in block.text
            else AMBIGUOUS
        )
    return GOOD if features.prose else AMBIGUOUS


def inherit_labels(blocks: Sequence[Block], labels: Sequence[str]) -> list[str]:
    """Run the second pass, giving each ambiguous block the label of the nearest unambiguous block.

    Of the preceding and following neighbours, the nearer is the one with the deeper common ancestor; ties resolve to
    good. A good label propagates only within its own container, unless the other neighbour is also good. Headings
    prefer the following neighbour.
    """
    before = _find_nearest_labelled(
        blocks, labels, range(len(blocks)), lambda i: blocks[i].shared_depth
    )
    after = _find_nearest_labelled(
        blocks, labels, range(len(blocks))[::-1], lambda i: blocks[i + 1].shared_depth
    )

    def resolve_label(i: int) -> str:
        neighbours = [neighbour for neighbour in (before[i], after[i]) if neighbour]
        good_neighbours = [
            (j, shared_depth) for j, shared_depth in neighbours if labels[j] == GOOD
        ]
        if len(good_neighbours) == 2:
            return GOOD
        if blocks[i].element.is_heading and after[i]:
            j, shared_depth = after[i]
            if labels[j] == GOOD or shared_depth >= blocks[i].element.depth - 1:
                return labels[j]
        if not good_neighbours:
            return BAD
        [(j, shared_depth)] = good_neighbours
        in_scope = (
            blocks[i].element.in_article or shared_depth >= blocks[j].element.depth - 1
        )
        return (
            GOOD
            if in_scope and shared_depth == max(depth for _, depth in neighbours)
            else BAD
        )

    return [
        resolve_label(i) if label == AMBIGUOUS else label
        for i, label in enumerate(labels)
    ]


def _find_nearest_labelled(
    blocks: Sequence[Block],
    labels: Sequence[str],
    scan_order: range,
    step_depth: Callable[[int], int],
) -> dict[int, tuple[int, int] | None]:
    """Map each block to the previous unambiguous block in ``scan_order`` and the depth of their common ancestor."""
    nearest, last = {}, None
    for i in scan_order:
        nearest[i] = last = last and (last[0], min(last[1], step_depth(i)))
        if labels[i] != AMBIGUOUS and not _is_in_article_boilerplate(blocks[i]):
            last = i, blocks[i].element.depth
    return nearest


def _is_in_article_boilerplate(block: Block) -> bool:
    """Check for boilerplate inside an article, such as an advert, which should not affect neighbouring labels."""
    return block.element.is_furniture and block.element.in_article


def _find_boilerplate_section_blocks(blocks: Sequence[Block]) -> set[int]:
    """Return the indices of blocks in boilerplate sections, such as one headed "3 comments".

    A section ends with its container, at a heading of equal or higher rank, or where plain paragraphs resume after a
    list or nested container.
    """
    indices, heading = set(), None
    for i, block in enumerate(blocks):
        level = block.element.heading_level
        if heading:
            is_peer = (
                0 < level <= heading.heading_level
                and block.element.depth <= heading.depth
            )
            body_resumes = (
                not level
                and block.element.depth <= heading.depth < blocks[i - 1].element.depth
            )
            if is_peer or body_resumes or block.shared_depth < heading.depth - 1:
                heading = None
        if not heading and level > 1 and _BOILERPLATE_HEADING.fullmatch(block.text):
            heading = block.element
        if heading:
            indices.add(i)
    return indices


def _find_headline_article_blocks(
    blocks: Sequence[Block], marked: Sequence[int]
) -> list[int]:
    """Return the block indices of the ``article`` element that has a headline and the most body text, if any.

    Sibling ``article`` elements are treated as teasers. Nested ones, such as live blog entries, are included.
    """
    elements = [blocks[i].element for i in marked]
    sizes = sorted(
        (el.inner.start, len(blocks[i].text))
        for i, el in zip(marked, elements)
        if not el.is_headline
    )
    offsets = list(accumulate((size for _, size in sizes), initial=0))

    def text_size(story: Element) -> int:
        return (
            offsets[bisect_left(sizes, (story.inner.stop,))]
            - offsets[bisect_left(sizes, (story.inner.start,))]
        )

    story = max(
        (el.story for el in elements if el.is_headline),
        key=lambda s: text_size(s) if s else offsets[-1],
    )
    return (
        [i for i, el in zip(marked, elements) if story.holds(el)]
        if story and text_size(story)
        else []
    )


def _select_article_blocks(blocks: Sequence[Block], labels: Sequence[str]) -> list[int]:
    """Return the indices of blocks not labelled bad, restricted to the article region if one can be identified.

    Article markup is trusted if it contains the headline or prose, or if the page has no prose at all. A headline
    directly above it is also included. Otherwise, the region is the headline's innermost ancestor that has at least as
    much text as the blocks of any single container.
    """
    candidates = [i for i, label in enumerate(labels) if label != BAD]
    marked = [i for i in candidates if blocks[i].element.in_article]
    if marked and (
        GOOD not in labels
        or any(labels[i] == GOOD or blocks[i].element.is_headline for i in marked)
    ):
        if any(blocks[i].element.is_headline for i in marked):
            return _find_headline_article_blocks(blocks, marked) or marked
        previous = marked[0] - 1
        return (
            [previous, *marked]
            if previous in candidates and blocks[previous].element.is_headline
            else marked
        )
    headline_index = next(
        (i for i in candidates if blocks[i].element.is_headline), None
    )
    if headline_index is None:
        return candidates

    shared_depths = {headline_index: blocks[headline_index].element.depth - 1}
    for i in range(headline_index + 1, len(blocks)):
        shared_depths[i] = min(shared_depths[i - 1], blocks[i].shared_depth)
    for i in reversed(range(headline_index)):
        shared_depths[i] = min(shared_depths[i + 1], blocks[i + 1].shared_depth)
    chars_by_container = Counter()
    chars_by_depth = Counter()
    for i in candidates:
        chars_by_container[blocks[i].element.boxes[0]] += len(blocks[i].text)
        chars_by_depth[shared_depths[i]] += len(blocks[i].text)
    depths = sorted(chars_by_depth, reverse=True)
    min_chars = max(chars_by_container.values())
    min_depth = depths[
        bisect_left(list(accumulate(map(chars_by_depth.get, depths))), min_chars)
    ]
    return [i for i in candidates if shared_depths[i] >= min_depth]


def main_text(
    html: str, stop_words: Collection[str], rules: BlockRules = BlockRules()
) -> str:
    """Extract the main text of a single page."""
    blocks, elements = split_blocks(html)
    features = [measure_block(block, stop_words, rules) for block in blocks]
    classify_elements(elements, blocks, features)
    boilerplate = _find_boilerplate_section_blocks(blocks)
    initial_labels = [
        BAD if i in boilerplate else classify_block(block, features[i], rules)
        for i, block in enumerate(blocks)
    ]
    article_labels = {
        i: initial_labels[i] for i in _select_article_blocks(blocks, initial_labels)
    }
    # Short notes, tables and languages without a stop-word list have no good block, so fall back to the longest one.
    if article_labels and GOOD not in article_labels.values():
        article_labels[max(article_labels, key=lambda i: len(blocks[i].text))] = GOOD
    labels = inherit_labels(
        blocks, [article_labels.get(i, BAD) for i in range(len(blocks))]
    )
    return " ".join(block.text for block, label in zip(blocks, labels) if label == GOOD)


def _extract(
    stop_words: Collection[str], rules: BlockRules, pages: pa.Array
) -> pa.Array:
    return pa.array(
        [main_text(html, stop_words, rules) for html in pages.to_pylist()], pa.string()
    )
