"""Derives boilerplate and article hints from an element's tag, class, id and role. Its text can override them."""

import re
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple


class BoilerplateLevel(IntEnum):
    """How strongly the markup suggests boilerplate. Higher levels need more prose to override."""

    NONE = 0
    # A keyword that is only part of a longer name, as in "social-policy" or "ad-free".
    WORD = 1
    # A UI control with no running text, such as "share-buttons".
    CONTROL = 2
    # A page region, such as "sidebar". These names also appear on the layout wrappers around the region.
    PLACE = 3
    # A type of text that reads like an article, such as "reader-comments".
    GENRE = 4


_BOILERPLATE_TAGS = {
    BoilerplateLevel.PLACE: "form header",
    BoilerplateLevel.GENRE: "aside dialog footer menu nav",
}
_BOILERPLATE_WORDS = {
    BoilerplateLevel.CONTROL: "breadcrumb login menu nav navbar navigation pager pagination search share sharing social toolbar",
    BoilerplateLevel.PLACE: "alert banner complementary contentinfo foot footer header masthead modal popup side sidebar topbar "
    "widget",
    BoilerplateLevel.GENRE: "ad adsbygoogle adsense advert advertisement advertising comment consent cookie copyright dialog "
    "disqus gdpr newsletter notice promo recommended related replies reply respond signup sponsor sponsored subscribe",
}
ARTICLE_TAGS = {"article", "main"}
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Neutral words that describe a container's shape, position or owner rather than its content.
_LAYOUT_WORDS = set(
    "area author bar block body bottom box button col column container form global inline inner item left link list "
    "meta outer page panel primary reader right secondary section site slot text thread top unit user wrap "
    "wrapper".split()
)

_LEVEL_BY_TAG = {
    tag: level for level, tags in _BOILERPLATE_TAGS.items() for tag in tags.split()
}
_LEVEL_BY_WORD = {
    word: level for level, words in _BOILERPLATE_WORDS.items() for word in words.split()
}
_KNOWN_WORDS = {
    word + suffix: word
    for word in (*_LEVEL_BY_WORD, *_ARTICLE_WORDS, *_LAYOUT_WORDS)
    for suffix in ("", "s")
}
_MAX_KNOWN_WORD_LENGTH = max(map(len, _KNOWN_WORDS))
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class MarkupHints(NamedTuple):
    """The boilerplate level (``doubt``) and the article and header flags inferred from an element's tag and names."""

    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    is_article: bool = False
    is_header: bool = False


def classify_markup(tag: str, names: Iterable[str]) -> MarkupHints:
    """Derive markup hints from an element's tag and names.

    A name gets full weight only if all its words are recognized. Conflicting names count as weak evidence.
    """
    level = BoilerplateLevel.NONE
    is_article = tag == "main"
    is_header = tag == "header"
    for name in names:
        words = [
            word
            for part in _NAME_PART.findall(name)
            for word in _split_known_words(part.lower())
        ]
        name_level = max(
            (_LEVEL_BY_WORD.get(word, BoilerplateLevel.NONE) for word in words),
            default=BoilerplateLevel.NONE,
        )
        level = max(
            level, name_level if all(words) else min(name_level, BoilerplateLevel.WORD)
        )
        is_article |= (
            all(words) and not name_level and not _ARTICLE_WORDS.isdisjoint(words)
        )
        is_header |= all(words) and "header" in words
    if is_article and level < BoilerplateLevel.GENRE:
        level = min(level, BoilerplateLevel.WORD)
    level = max(level, _LEVEL_BY_TAG.get(tag, BoilerplateLevel.NONE))
    return MarkupHints(
        level,
        is_article or tag in ARTICLE_TAGS,
        is_header and level < BoilerplateLevel.GENRE,
    )


def _split_known_words(part: str) -> list[str | None]:
    """Split ``part`` into one or two known words, as in "commentlist". Return ``[None]`` if there is no match."""
    if part in _KNOWN_WORDS:
        return [_KNOWN_WORDS[part]]
    splits = (
        [_KNOWN_WORDS.get(part[:i]), _KNOWN_WORDS.get(part[i:])]
        for i in range(2, min(len(part), _MAX_KNOWN_WORD_LENGTH + 1))
    )
    return next(filter(all, splits), [None])
