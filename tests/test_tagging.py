import random
from datetime import date, datetime

from pyspark.sql import Row

from newsloom import lexicons
from newsloom.functions.keywords import Lexicon
from newsloom.operators import tagging
from newsloom.sources.tables import read_lexicons, read_stop_words
from tests.support import apply_column_function, rows, table

ARTICLES_SCHEMA = (
    "title string, description string, country string, published_at timestamp_ntz"
)


def best(spark, lexicon, texts):
    matches = apply_column_function(
        spark, lambda text: lexicon.best_match(text, "none"), texts
    )
    return [(match["label"], match["score"]) for match in matches]


def test_first_match_follows_rule_order(spark):
    lexicon = Lexicon.of(lexicons.FEED_COUNTRY)
    texts = ["India and PAKISTAN", "Jerusalem", "Tehran", None]
    countries = apply_column_function(
        spark, lambda text: tagging.country_first_match(text, lexicon), texts
    )
    assert countries == ["Pakistan", "United States", "Other", "Other"]


def test_best_match_breaks_ties_by_label_order(spark):
    texts = ["rain", "software", "storm flood storm", "notes", None]
    expected = [
        ("technology", 1),
        ("geopolitics", 1),
        ("weather", 2),
        ("none", 0),
        ("none", 0),
    ]
    assert best(spark, Lexicon.of(lexicons.CATEGORY), texts) == expected


def test_score_counts_overlapping_keywords(spark):
    texts = ["Indian and Pakistan", "option", "Palestine", "Turkey"]
    expected = [("India", 2), ("Pakistan", 1), ("Gaza", 1), ("none", 0)]
    assert best(spark, Lexicon.of(lexicons.TEXT_COUNTRY), texts) == expected


def test_rules_with_special_characters_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = ["a", "b", " ", "'", "\\", '"', "%", ".", "é", "📰", "${x}"]
    labels = ["X", "it's", "\\Z"]
    rules = [
        (rng.choice(labels), "".join(rng.choices(fragments, k=rng.randint(1, 3))))
        for _ in range(25)
    ]
    rules += rules[:5]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))).upper() for _ in range(300)
    ]

    def reference_best_match(text):
        scores = {
            label: len(
                {
                    k
                    for rule_label, k in rules
                    if rule_label == label and k in text.lower()
                }
            )
            for label, _ in rules
        }
        return max([("none", 0), *scores.items()], key=lambda entry: entry[1])

    lexicon = Lexicon(tuple(rules))
    assert best(spark, lexicon, texts) == [reference_best_match(text) for text in texts]
    assert apply_column_function(
        spark, lambda text: lexicon.first_match(text, "none"), texts
    ) == [
        next((label for label, keyword in rules if keyword in text.lower()), "none")
        for text in texts
    ]


def test_lexicon_supports_thousands_of_rules(spark):
    lexicon = Lexicon(tuple((f"label {i % 3}", f"<{i}>") for i in range(3000)))
    texts = ["<2998> <2999> <2>", "<3000>"]
    assert best(spark, lexicon, texts) == [("label 2", 2), ("none", 0)]
    assert apply_column_function(
        spark, lambda text: lexicon.first_match(text, "none"), texts
    ) == ["label 2", "none"]


def test_empty_lexicon_returns_default(spark):
    assert best(spark, Lexicon(), ["war"]) == [("none", 0)]
    assert apply_column_function(
        spark, lambda text: Lexicon().first_match(text, "none"), ["war"]
    ) == ["none"]


def test_enrichment_uses_built_in_rules_and_falls_back_to_feed_country(spark, tmp_path):
    day = datetime(2026, 1, 1)
    articles = [
        ("an x Ir", None, "Peru", day),
        (None, "film", " Peru ", day),
        (None, None, None, day),
    ]
    articles.append(("undated war", "", "", None))
    enriched = tagging.enrich_articles(
        table(spark, ARTICLES_SCHEMA, articles), read_lexicons(spark, str(tmp_path))
    )
    assert rows(
        enriched,
        "text",
        "category",
        "inferred_country",
        "country_for_ml",
        "source_system",
    ) == [
        (" ", "general", "Unknown", "Unknown", "Unknown"),
        (" film", "entertainment", "Unknown", " Peru ", "Unknown"),
        ("an x Iran x Ir ", "general", "Iran", "Iran", "Unknown"),
    ]
    assert rows(enriched.filter(~enriched.has_text), "text") == [(" ",)]
    assert "the" in read_stop_words(spark, str(tmp_path))


def test_rules_with_same_keyword_are_counted_separately(spark):
    rules = [
        Row(rule_id=i, rule_set="s", label="L", keyword=keyword)
        for i, keyword in enumerate(["ab", "ab", "z"])
    ]
    articles = table(
        spark,
        ARTICLES_SCHEMA,
        [("AB ab", "ab", None, datetime(2024, 1, 2)), ("ab", None, None, None)],
    )
    week_end = date(2024, 1, 7)
    match_counts = tagging.count_weekly_rule_matches(articles, rules)
    assert rows(match_counts, "rule_id", "week_end", "n") == [
        (0, week_end, 1),
        (1, week_end, 1),
    ]
