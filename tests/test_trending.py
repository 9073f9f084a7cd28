import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from newsloom.operators import shaping, trending
from newsloom.operators.trending import find_rising_terms
from tests.support import reference_term_counts, rows, table

ARTICLES_SCHEMA = "published_at timestamp_ntz, title string, description string"


def test_rising_terms_compare_to_previous_nonempty_week_with_exact_ties(spark):
    weeks = {
        datetime(2026, 1, 4, 23, 59): ["gone", "aa bb", "aa", *[None] * 7],
        datetime(2026, 1, 19): ["AA aa", " aa", "aa", "bb", "bb", *[""] * 5],
        datetime(2026, 1, 26): ["gone the gone", "aa", None, None],
        None: ["undated"],
    }
    articles = table(
        spark,
        ARTICLES_SCHEMA,
        [(ts, title) for ts, titles in weeks.items() for title in titles],
    )
    # 3/10 - 2/10 must tie with 2/10 - 1/10, although it is smaller in floating point.
    assert rows(find_rising_terms(articles, ["the"], k=2)) == [
        (date(2026, 1, 25), 1, "aa", 3, 10, 2, 10, pytest.approx(0.1)),
        (date(2026, 1, 25), 2, "aa aa", 1, 10, 0, 10, 0.1),
        (date(2026, 2, 1), 1, "gone", 1, 4, 0, 10, 0.25),
        (date(2026, 2, 1), 2, "gone gone", 1, 4, 0, 10, 0.25),
    ]
    assert rows(find_rising_terms(articles.limit(0), [])) == []


def reference_rising_terms(weeks: dict[datetime, list], k: int) -> list[tuple]:
    """Compute ``(week_end, position, term, n, n_before)`` in plain Python from titles keyed by week start (Monday)."""
    counts = {
        week: Counter(term for title in titles for term in reference_term_counts(title))
        for week, titles in weeks.items()
    }
    expected = []
    for prev_week, week in zip(weeks, list(weeks)[1:]):
        negated_deltas = [
            (
                Fraction(counts[prev_week][term], len(weeks[prev_week]))
                - Fraction(n, len(weeks[week])),
                term,
            )
            for term, n in counts[week].items()
        ]
        for position, (_, term) in enumerate(
            sorted(entry for entry in negated_deltas if entry[0] < 0)[:k], 1
        ):
            expected.append(
                (
                    week.date() + timedelta(6),
                    position,
                    term,
                    counts[week][term],
                    counts[prev_week][term],
                )
            )
    return expected


@pytest.mark.parametrize(
    ("one_in", "may_broadcast"), [(5, True), (20, True), (5, False)]
)
def test_rare_terms_outrank_common_terms_with_smaller_increases(
    spark, monkeypatch, one_in, may_broadcast
):
    monkeypatch.setattr(trending, "RARE_ONE_IN", one_in)
    if not may_broadcast:
        monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", 10)
    rng = random.Random(3)
    words = [None, "", "aa bb", *[f"w{i}" for i in range(15)]]
    weekly_titles = [
        ["aa"] * 10 + ["bb"] * 10 + ["rare"] + [None] * 19,
        ["aa"] * 11 + ["bb"] * 11 + ["rare"] * 5 + ["new"] + [""] * 12,
        ["aa"] * 20 + ["bb"] * 20,
        [None],
        *[rng.choices(words, k=size) for size in (60, 3, 90, 90, 40)],
    ]
    weeks = {
        datetime(2026, 1, 5) + timedelta(weeks=2 * i): titles
        for i, titles in enumerate(weekly_titles)
    }
    records = [(week, title) for week, titles in weeks.items() for title in titles] + [
        (None, "undated")
    ]
    result = find_rising_terms(table(spark, ARTICLES_SCHEMA, records), [], k=2)
    assert rows(
        result, "week_end", "position", "term", "n", "n_before"
    ) == reference_rising_terms(weeks, 2)


def test_tie_between_rare_and_common_term_at_cutoff_is_broken_alphabetically(spark):
    weeks = {
        datetime(2026, 1, 5): ["zz", *[None] * 9],
        datetime(2026, 1, 12): [*["zz"] * 3, "aa", "aa", *[None] * 5],
    }
    articles = table(
        spark,
        ARTICLES_SCHEMA,
        [(week, title) for week, titles in weeks.items() for title in titles],
    )
    assert rows(find_rising_terms(articles, [], k=1), "term", "n", "n_before") == [
        ("aa", 2, 0)
    ]


def test_rare_terms_are_not_reshuffled_when_common_terms_rank_highest(
    spark, monkeypatch
):
    row_counts, top_rows = [], trending.top_rows
    monkeypatch.setattr(
        trending,
        "top_rows",
        lambda df, *args: row_counts.append(df.count()) or top_rows(df, *args),
    )
    records = [(datetime(2026, 1, 5), f"old{i}") for i in range(2000)]
    records += [
        (datetime(2026, 1, 12), f"new{i}" if i % 10 else "storm") for i in range(2000)
    ]
    assert rows(
        find_rising_terms(table(spark, ARTICLES_SCHEMA, records), [], k=1), "term", "n"
    ) == [("storm", 200)]
    assert sum(row_counts) == 1
