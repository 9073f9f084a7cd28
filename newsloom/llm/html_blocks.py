"""Splits an HTML page into blocks of visible text, each annotated with its markup hints."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from newsloom.llm.html_names import BoilerplateLevel, MarkupHints, classify_markup

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end the current block and start a new one.
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Elements without content, and elements whose content is not rendered as page text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements whose end tag may be omitted before a sibling.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Python rejects integers with thousands of digits. Eight significant digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element, including the state inherited from its ancestors.

    ``depth`` counts the block elements among itself and its ancestors, and ``boxes`` holds the indices of the innermost
    two. Elements are indexed in document order, and ``inner`` is the index range of the element and its descendants.
    ``story`` is the nearest ``article`` ancestor, and ``header`` the nearest header ancestor. ``is_furniture`` (the
    boilerplate flag) and ``in_article`` are set later, when the ``markup`` hints are evaluated.
    """

    tag: str
    parent: "Element | None" = None
    inner: range = range(0)
    is_block: bool = False
    depth: int = 0
    boxes: tuple[int, int] = (-1, -1)
    story: "Element | None" = None
    header: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    heading_level: int = 0
    markup: MarkupHints = MarkupHints()
    is_furniture: bool = False
    in_article: bool = False

    @property
    def is_heading(self) -> bool:
        return self.heading_level > 0

    @property
    def is_headline(self) -> bool:
        return self.heading_level == 1

    def holds(self, other: "Element") -> bool:
        return other.inner.start in self.inner


@dataclass(frozen=True)
class Block:
    """A text block. ``shared_depth`` is the depth of the innermost block element shared with the previous block."""

    text: str
    link_density: float
    element: Element
    shared_depth: int


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the blocks and elements in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Append an end tag so that a truncated trailing tag is parsed as markup rather than text.
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html) + "</html>")
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = self._current = Element("")
        self._elements = [self._page]
        self._n_open = Counter()
        self._blocks: list[Block] = []
        self._runs: list[tuple[str, Element]] = []
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._n_open["button"]:
            self._close("p")
            self._end_block()
            while tag in _CLOSED_BY.get(self._current.tag, ()):
                self._leave()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._runs.append((data, self._current))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as a comment, as browsers do. Some ``HTMLParser`` versions would raise an error."""
        return self.parse_bogus_comment(start)

    def finish(self) -> tuple[list[Block], list[Element]]:
        self.close()
        while self._current is not self._page:
            self._leave()
        self._end_block()
        return self._blocks, self._elements

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        index = len(self._elements)
        names = []
        # Skip misleading names: on headings they echo the text, on the body they list page parts, in code mark syntax.
        is_code = self._n_open["pre"] or self._n_open["code"]
        if attributes and not (
            tag in _HEADING_TAGS or tag in ("html", "body") or is_code
        ):
            names = " ".join(
                attributes.get(name, "") for name in _NAMING_ATTRIBUTES
            ).split()
        markup = (
            classify_markup(tag, names)
            if names or tag in _BLOCK_TAGS
            else MarkupHints()
        )
        is_block = tag in _BLOCK_TAGS or (
            markup.doubt == BoilerplateLevel.GENRE and tag != "a"
        )
        if is_block and tag not in _BLOCK_TAGS:
            self._end_block()
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDING_STYLE.search(attributes["style"])
        )
        self._current = Element(
            tag,
            parent,
            inner=range(index, index),
            is_block=is_block,
            depth=parent.depth + is_block,
            boxes=(parent.boxes[1], index) if is_block else parent.boxes,
            story=parent if parent.tag == "article" else parent.story,
            header=parent if parent.markup.is_header else parent.header,
            is_unseen=parent.is_unseen or tag in _IGNORED_TAGS or bool(is_hidden),
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            heading_level=int(tag[1]) if tag in _HEADING_TAGS else parent.heading_level,
            markup=markup if is_block else MarkupHints(),
        )
        self._elements.append(self._current)
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        open_count = self._n_open[tag]
        while open_count and self._n_open[tag] == open_count:
            self._leave()

    def _leave(self) -> None:
        element = self._current
        if element.is_block:
            self._end_block()
        self._current, element.inner = element.parent, range(
            element.inner.start, len(self._elements)
        )
        self._n_open[element.tag] -= 1
        self._shared_depth = min(self._shared_depth, self._current.depth)

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        text = " ".join("".join([data for data, _ in runs]).split())
        if text:
            link_chars = sum(
                len(" ".join(data.split())) for data, element in runs if element.is_link
            )
            first_element = next(element for data, element in runs if data.strip())
            self._blocks.append(
                Block(text, link_chars / len(text), first_element, self._shared_depth)
            )
            self._shared_depth = first_element.depth
