"""Tests for analytical queries on small synthetic datasets with hand-calculated expected values."""

from datetime import datetime

import pytest
from pytest import approx

from moodring.catalog import named_queries
from tests.building import WORD_LISTS, at, post, collect_sorted_rows, write_tables


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            named_queries()[query_name](
                spark, write_tables(tmp_path, word_lists=WORD_LISTS, **tables)
            )
        )

    return run_query


def test_author_influence_is_weighted_by_repost_count(result_of):
    """Only user 1 reposts, so their PageRank x solves x = 0.05 + 0.85 * (1 - x) / 3; the others split an extra 0.85 * x."""
    posts = [
        post(n, user_id=1, repost_of_user_id=author_id)
        for n, author_id in enumerate([2, 2, 2, 3, 1, None])
    ]
    x = 1 / 3.85
    assert result_of("author_influence", posts=posts + posts[:1]) == [
        (1, approx(x), 0, 4),
        (2, approx(x + 0.85 * x * 3 / 4), 3, 0),
        (3, approx(x + 0.85 * x / 4), 1, 0),
    ]


def test_neutral_posts_do_not_flip_author_polarity_or_end_streaks(result_of):
    texts = ["good", "bad", None, "bad bad", "bad", "good good good"]
    posts = [
        post(n, text, n, client_app=[None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    assert result_of("author_sentiment", posts=[*posts, post(9, "the", user_id=2)]) == [
        (1, 6, 2, 3, 0.0, 2, 3, 2),
        (2, 1, 0, 0, 0.0, 0, 0, 0),
    ]


def test_polarity_propagation_moves_cooccurring_hashtags_toward_their_mean(result_of):
    """The mean of #a and #b stays at 5/8; their deviation d starts at 1/8 and follows d -> (1/8 - d) / 2 for ten iterations."""
    posts = [
        post(1, "good #a"),
        post(2, "good #a"),
        post(3, "#a #b #b"),
        post(4, "bad #c"),
    ]
    deviation = 1 / 24 + (1 / 12) / 2**10
    assert result_of("spread_hashtag_polarity", posts=posts) == [
        ("#a", 1, 3 / 4, approx(5 / 8 + deviation)),
        ("#b", 1, 1 / 2, approx(5 / 8 - deviation)),
        ("#c", 0, approx(1 / 3), approx(1 / 3)),
    ]


def test_capture_clock_repair_handles_run_spanning_noon(result_of):
    times = ["11:59:55", "12:00:01", "12:00:15", "01:00:15"]
    lines = [
        {"run_id": 1, "line_no": n, "line": f"####en; 21-03-28 {time}; 1;1"}
        for n, time in enumerate(times)
    ]
    runs = [{"run_id": 1, "site": "local", "started_at": datetime(2021, 3, 28, 11)}]
    assert [
        row[3:]
        for row in result_of(
            "repair_capture_clock", console_lines=lines, capture_runs=runs
        )
    ] == [
        (datetime(2021, 3, 28, 11, 59, 55), None, 0),
        (datetime(2021, 3, 28, 12, 0, 1), 6, 0),
        (datetime(2021, 3, 28, 12, 0, 15), 14, 2),
        (datetime(2021, 3, 28, 13, 0, 15), 3600, 719),
    ]


def test_language_correlation_detects_ten_minute_lag(result_of):
    """English scores are 1, 2, 0, 1. At zero lag, the overlapping series 2, 0, 1 and 1, 2, 0 have correlation -1/2."""
    indexed_scores = list(enumerate([1, 2, 0, 1]))
    posts = [post(n, "good " * score, 600 * n) for n, score in indexed_scores]
    posts += [
        post(10 + n, "bello " * score, 600 * (n + 1), lang="it")
        for n, score in indexed_scores
    ]
    correlations = {
        row[:3]: row[3:] for row in result_of("language_mood_correlation", posts=posts)
    }
    assert len(correlations) == 39 and correlations["br", "en", 0] == (0, None)
    assert [correlations["en", "it", lag] for lag in (-10, 0, 10)] == [
        (2, None),
        (3, approx(-0.5)),
        (4, approx(1)),
    ]


def test_trending_hashtags_rank_by_growth_rather_than_volume(result_of):
    texts_by_second = {
        0: ["#old"] * 2 + ["#flat"] * 3,
        3600: ["good #old"] * 5 + ["#flat #new #new bad"] * 3 + ["#rare"] * 2,
    }
    posts = [
        post(second + n, text, second)
        for second, texts in texts_by_second.items()
        for n, text in enumerate(texts)
    ]
    assert result_of("trending_hashtags", posts=posts) == [
        ("en", at(0), 1, "#flat", 3, 0, 4.0, 0.0),
        ("en", at(3600), 1, "#new", 3, 0, 4.0, -1.0),
        ("en", at(3600), 2, "#old", 5, 2, 2.0, 1.0),
    ]


def test_feed_quality_audit_counts_issues_by_arrival_hour(result_of):
    posts = [
        post(1, " ", 10, lang="EN"),
        post(2, None, 40, created_at=at(41)),
        post(2, "x", 7300, created_at=at(41)),
    ]
    assert result_of("feed_quality_audit", posts=posts) == [
        (at(0), 2, 2, 2, 1, 0, 1, 30_000_000),
        (at(7200), 1, 0, 0, 0, 1, 0, 7_260_000_000),
    ]


def test_word_contributions_sum_to_mean_sentiment_change(result_of):
    """The mean score falls from 2/2 to -1/4."""
    texts_by_second = {
        0: ["good good", None],
        3600: ["good bad", "bad", "bad kind", "the"],
        3 * 3600: ["bad"],
    }
    posts = [
        post(second + n, text, second)
        for second, texts in texts_by_second.items()
        for n, text in enumerate(texts)
    ]
    assert result_of("explain_mood_shifts", posts=posts) == [
        ("en", at(3600), "bad", -1, 3, 0, -0.75, 1, -1.25),
        ("en", at(3600), "good", 1, 1, 2, -0.75, 2, -1.25),
        ("en", at(3600), "kind", 1, 1, 0, 0.25, 3, -1.25),
    ]


def test_repost_groups_are_transitive_and_exclude_low_overlap_accounts(result_of):
    """Accounts 5 and 7 repost two minutes apart but are connected via 6. Account 8 overlaps on 2 of 21 reposts, 9 on one."""
    reposts = [
        (user_id, original_id, second)
        for original_id in (1, 2)
        for user_id, second in {5: 0, 6: 60, 7: 120}.items()
    ]
    reposts += [(8, original_id, 0) for original_id in range(1, 22)] + [
        (9, 1, 0),
        (9, 2, 181),
    ]
    posts = [
        post(n, "bad", second, user_id=user_id, repost_of_id=original_id)
        for n, (user_id, original_id, second) in enumerate(reposts)
    ]
    assert result_of("coordinated_repost_groups", posts=posts) == [
        (5, 5, 3, 1, 2, -6),
        (6, 5, 3, 2, 2, -6),
        (7, 5, 3, 1, 2, -6),
    ]
