"""Keyword rules as column expressions, so tagging needs no joins, shuffles or Python UDFs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, nested_literal, let


def _lower_or_empty(text: ColumnOrName) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def _matching_keywords(keywords: Column, lower_text: Column) -> Column:
    return F.filter(keywords, lambda keyword: lower_text.contains(keyword))


def keyword_hits(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return the distinct ``keywords`` that are substrings of the lowercased ``text``."""
    candidates = nested_literal(sorted(set(keywords)), "array<string>")
    return let(
        _lower_or_empty(text),
        lambda lower_text: _matching_keywords(candidates, lower_text),
    )


@dataclass(frozen=True)
class Lexicon:
    """Ordered ``(label, keyword)`` rules.

    A keyword matches if it is a substring of the lowercased text. Word boundaries are ignored, so ``ai`` matches
    "said". Null text is treated as empty.
    """

    rules: tuple[tuple[str, str], ...] = ()

    @classmethod
    def of(cls, keywords_by_label: Mapping[str, Iterable[str]]) -> "Lexicon":
        """Build a lexicon from a ``{label: keywords}`` mapping, preserving its order."""
        return cls(
            tuple(
                (label, word)
                for label, words in keywords_by_label.items()
                for word in words
            )
        )

    def first_match(self, text: ColumnOrName, default: str) -> Column:
        """Return the label of the first rule that matches anywhere in ``text``, or ``default`` if none does."""
        rules = nested_literal(self.rules, "array<array<string>>")

        def find_first_label(lower_text: Column) -> Column:
            return F.aggregate(
                rules,
                F.lit(None).cast("string"),
                lambda label, rule: F.coalesce(
                    label, F.when(lower_text.contains(rule[1]), rule[0])
                ),
            )

        return F.coalesce(let(_lower_or_empty(text), find_first_label), F.lit(default))

    def best_match(self, text: ColumnOrName, default: str) -> Column:
        """Return a struct holding the ``label`` with the most distinct keyword matches and that count as ``score``.

        Ties go to the earlier label. ``default`` is ordered first, so it is returned when nothing matches.
        """
        keywords: dict[str, set[str]] = {}
        for label, keyword in self.rules:
            keywords.setdefault(label, set()).add(keyword)
        candidates = nested_literal(
            [
                {"label": label, "keywords": sorted(words)}
                for label, words in [(default, ()), *keywords.items()]
            ],
            "array<struct<label: string, keywords: array<string>>>",
        )

        def score_labels(lower_text: Column) -> Column:
            return F.transform(
                candidates,
                lambda candidate, index: F.struct(
                    F.size(_matching_keywords(candidate["keywords"], lower_text)).alias(
                        "score"
                    ),
                    (-index).alias("precedence"),
                    candidate["label"].alias("label"),
                ),
            )

        return F.array_max(let(_lower_or_empty(text), score_labels))


@dataclass(frozen=True)
class TaggingLexicons:
    """The three lexicons used to tag articles."""

    feed_country: Lexicon
    category: Lexicon
    text_country: Lexicon
