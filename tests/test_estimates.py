"""Compare approximate aggregates with exact results, at cardinalities that exceed every sketch's capacity."""

import math
import random
from collections import Counter, defaultdict

import pytest

from moodring.limits import REPLAY_ROWS_PER_CORE
from moodring.plans import estimates
from moodring.session import session_settings
from moodring.streaming.monitors import approx_heavy_pairs
from tests.building import WORD_LISTS, at, post, collect_sorted_rows, write_tables
from tests.comparing import fetch_sql_rows


@pytest.fixture(scope="module")
def crowded_dir(session, tmp_path_factory) -> str:
    """Write skewed posts: a third share one hashtag, a third draw from a small set, and the rest have unique ones."""
    rng = random.Random(3)
    posts = []
    for post_id in range(90_000):
        hashtag = rng.choice(
            ["hot", f"warm{int(rng.expovariate(0.05))}", f"rare{post_id}"]
        )
        second = rng.choice([0, 0, 0, 0, 80_000]) + rng.randrange(3000)
        lag = rng.paretovariate(1) - 3
        text = f"{rng.choice(['good', 'bad'])} #{hashtag}"
        posts.append(
            post(
                post_id,
                text,
                second + lag,
                created_at=at(second),
                user_id=rng.randrange(50_000),
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("crowded"), posts=posts, word_lists=WORD_LISTS
    )


@pytest.fixture(params=["crowded_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(
    estimated: list[tuple], exact: list[tuple], abs_tolerance: int, min_pass_rate: float
) -> None:
    """Assert that last-column estimates are mostly within 5% and all within 10%, and other columns match exactly."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in sorted(exact)]
    errors = [
        (abs(actual[-1] - expected[-1]), expected[-1])
        for actual, expected in zip(estimated, sorted(exact))
    ]
    assert all(error <= max(3, 0.1 * expected) for error, expected in errors)
    assert sum(
        error <= max(abs_tolerance, 0.05 * expected) for error, expected in errors
    ) >= min_pass_rate * len(errors)


def assert_heavy_items(
    estimated: list[tuple], exact: list[tuple], n_keys: int, share: float
) -> None:
    """Check heavy hitters against exact counts. Rows are (*group keys, item, count); estimates add the group total."""
    totals = Counter()
    for row in exact:
        totals[row[:n_keys]] += row[-1]
    heavy_hitters = {row[:-2]: row[-2:] for row in estimated}
    assert len(heavy_hitters) == len(estimated) > 0
    assert set(heavy_hitters) <= {row[:-1] for row in exact}
    for row in exact:
        count, total = row[-1], totals[row[:n_keys]]
        if row[:-1] in heavy_hitters:
            assert count >= 0.8 * share * total
            assert heavy_hitters[row[:-1]] == (
                pytest.approx(count, abs=0.2 * share * total),
                total,
            )
        else:
            assert count < share * total


def test_distinct_pairs_per_24h_sliding_window(spark, data_dir):
    exact_sql = """
        SELECT lang, date_trunc('hour', received_at) + to_hours(k), count(*), count(DISTINCT (score, hashtag))
        FROM scored_tags, generate_series(1, 24) AS steps (k) GROUP BY ALL
    """
    assert_close_counts(
        collect_sorted_rows(estimates.approx_window_pairs(spark, data_dir)),
        fetch_sql_rows(exact_sql, data_dir),
        2,
        0.95,
    )


def test_distinct_authors_per_day_and_overall(spark, data_dir):
    exact_sql = """
        SELECT hashtag, period, count(DISTINCT row_id), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(created_at, '%Y-%m-%d'), 'all']) AS period FROM tag_uses) GROUP BY ALL
    """
    assert_close_counts(
        collect_sorted_rows(estimates.approx_hashtag_authors(spark, data_dir)),
        fetch_sql_rows(exact_sql, data_dir),
        1,
        0.99,
    )


def test_heavy_hitter_hashtags(spark, data_dir):
    exact = fetch_sql_rows(
        "SELECT lang, hashtag, count(*) FROM tag_uses WHERE lang IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    assert_heavy_items(
        collect_sorted_rows(estimates.approx_heavy_hashtags(spark, data_dir)),
        exact,
        n_keys=1,
        share=0.005,
    )


def test_heavy_hitter_pair_sketches_persist_across_restarts(spark, data_dir):
    exact_sql = "SELECT lang, date_trunc('hour', received_at), score, hashtag, count(*) FROM scored_tags GROUP BY ALL"
    with session_settings(
        spark,
        {
            REPLAY_ROWS_PER_CORE.key: str(
                32_000 // spark.sparkContext.defaultParallelism
            )
        },
    ):
        estimated = collect_sorted_rows(approx_heavy_pairs(spark, data_dir))
    assert_heavy_items(
        estimated, fetch_sql_rows(exact_sql, data_dir), n_keys=2, share=0.01
    )


def test_lag_quantiles(spark, data_dir):
    lags_by_hour = defaultdict(list)
    exact_sql = "SELECT date_trunc('hour', created_at), epoch_us(received_at) - epoch_us(created_at) FROM posts"
    for hour, lag in sorted(fetch_sql_rows(exact_sql, data_dir)):
        lags_by_hour[hour].append(lag)
    estimated = collect_sorted_rows(estimates.approx_lag_quantiles(spark, data_dir))
    assert [(row[0], row[1], row[-1]) for row in estimated] == [
        (hour, len(lags), lags[-1]) for hour, lags in lags_by_hour.items()
    ]
    for hour, n_rows, *quantiles, _ in estimated:
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                value
                in lags_by_hour[hour][
                    max(math.floor((q - 0.002) * n_rows) - 1, 0) : math.ceil(
                        (q + 0.002) * n_rows
                    )
                ]
            )
