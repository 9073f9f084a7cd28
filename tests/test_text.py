import random
import sys

import pytest
from newsloom.functions.terms import ngram_terms, term_frequencies
from newsloom.functions.text import (
    article_text,
    is_blank,
    contains_pattern,
    strip,
    strip_or_default,
)
from tests.support import apply_column_function, reference_term_counts, table, values


def test_strip_matches_python_str_strip(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    non_whitespace = [
        "\u200b",
        "\ufeff",
        "\u180e",
        "\x00",
        "\x1b",
        "à",
        "Å",
        "。",
        "📰",
    ]
    texts = [
        template.format(char)
        for char in whitespace + non_whitespace
        for template in ("{0}", "{0}a{0}b", "a {0}", " {0} 雪{0}{0}")
    ]
    assert apply_column_function(spark, strip, texts) == [
        text.strip() for text in texts
    ]
    assert apply_column_function(spark, is_blank, texts) == [
        not text.strip() for text in texts
    ]


def test_null_and_empty_are_blank(spark):
    texts = [None, "", "\t\u3000", " nan "]
    assert apply_column_function(spark, is_blank, texts) == [True, True, True, False]
    assert apply_column_function(
        spark, lambda text: strip_or_default(text, "-"), texts
    ) == ["-", "-", "-", "nan"]


def test_article_text_repeats_title_without_separator(spark):
    articles = table(
        spark,
        "title string, description string",
        [("a b", "c"), (None, "c"), ("a", None), (None, None)],
    )
    assert values(articles, article_text()) == [" ", " c", "a ", "a b c"]
    assert values(articles, article_text(title_repeat=2)) == [
        " ",
        " c",
        "a ba b c",
        "aa ",
    ]


@pytest.mark.parametrize(
    ("pattern", "regex", "expected"),
    [
        ("café|x.z", True, [True, False, True, True, None]),
        ("x.z", False, [False, False, False, True, None]),
        ("z \\E(", False, [False, False, False, True, None]),
    ],
)
def test_search_ignores_case_but_not_accents(spark, pattern, regex, expected):
    texts = ["LE CAFÉ", "cafe", "XYZ", "x.z \\e(", None]
    assert (
        apply_column_function(
            spark, lambda text: contains_pattern(text, pattern, regex), texts
        )
        == expected
    )


def test_bigrams_are_built_after_stop_word_removal(spark):
    [terms] = apply_column_function(
        spark,
        lambda text: ngram_terms(text, ["the", "of"]),
        ["The price of a Loaf, x 42"],
    )
    assert sorted(terms) == ["42", "loaf", "loaf 42", "price", "price loaf"]


@pytest.mark.parametrize("stop_words", [[], ["the", "of", "don't", "a.c"]])
def test_term_frequencies_match_reference_implementation(spark, stop_words):
    fragments = [
        "the",
        "THE",
        "of",
        "theof",
        "abc",
        "war",
        "İstanbul",
        "雪风",
        "किताब",
        "x",
        "a_1",
        "½½",
        "𝐀",
        "📰",
        "don't",
    ]
    rng = random.Random(1)
    texts = [None, "", "the", "war", "war war war", "long text " * 20_000]
    texts += [
        "".join(rng.choices(fragments + list("    .\n"), k=rng.randrange(30)))
        for _ in range(300)
    ]
    results = apply_column_function(
        spark, lambda text: term_frequencies(text, stop_words), texts
    )
    assert [
        [(entry["term"], entry["tf"]) for entry in term_counts]
        for term_counts in results
    ] == [sorted(reference_term_counts(text, stop_words).items()) for text in texts]
