"""Example-based tests of the scoring, hashtag and report rules."""

import pytest
from pyspark.sql import functions as F

from moodring.functions.clock import to_epoch_micros, hour_start, time_literal
from moodring.functions.formats import printed_time
from moodring.functions.hashtags import hashtags, most_frequent_tag
from moodring.functions.text import (
    contains_any,
    plain_words,
    preview,
    without_line_feeds,
)
from moodring.operators.lexicon import Lexicon
from moodring.operators.scoring import score_deliveries, scored_posts
from moodring.plans.reports import build_tracked_report, build_weighted_report
from tests.building import WORD_LISTS, at, make_df, post, collect_sorted_rows


def assert_maps(spark, column_fn, cases: dict) -> None:
    posts = make_df(
        spark, "posts", [post(post_id, text) for post_id, text in enumerate(cases)]
    )
    assert dict(posts.select("text", column_fn(F.col("text"))).collect()) == cases


def test_plain_words_keeps_only_alphabetic_tokens(spark):
    cases = {
        "Good  DAY": ["good", "day"],
        "good! covid19 #love café all-round": [],
        "good\n good\nday good\tday good\u00a0day": [],
        "\u212aind": ["kind"],
        "": [],
        None: [],
    }
    assert_maps(spark, plain_words, cases)


def test_main_hashtag_is_most_frequent_then_earliest(spark):
    cases = {
        "#a x #b #b": "#b",
        "#b #a": "#b",
        "#c #b #a #a #b": "#b",
        "#c #b #a": "#c",
        "#c #b #b #c": "#c",
        "#A #a #a, #A": "#A",
        "# x": "#",
        "x #p\n#q #p": "#p\n#q",
        "not#one \n#either": None,
        None: None,
    }
    assert_maps(spark, lambda text: most_frequent_tag(hashtags(text)), cases)


def test_main_hashtag_handles_large_number_of_hashtags(spark):
    text = " ".join(f"#{n}" for n in range(100_000)) + " #99999"
    assert_maps(spark, lambda text: most_frequent_tag(hashtags(text)), {text: "#99999"})


def test_preview_truncates_first_line_by_code_points(spark):
    assert_maps(
        spark,
        preview,
        {"one\r\ntwo": "one\r...", "\nx": "...", "😷" * 145: "😷" * 144 + "..."},
    )


def test_only_line_feeds_are_removed(spark):
    assert_maps(spark, without_line_feeds, {"a\nb\r\n\tc": "ab\r\tc", None: None})


def test_tracked_terms_are_literal_and_ignore_case(spark):
    cases = {
        "xCOVIDx": True,
        "c++ (new": True,
        "ccc (new": False,
        "": False,
        None: False,
    }
    assert_maps(spark, lambda text: contains_any(text, ["Covid", "C++ (", ""]), cases)


@pytest.mark.parametrize(
    ("hours", "printed"),
    [(-2, "12:00:05"), (0, "02:00:05"), (10, "12:00:05"), (11, "01:00:05")],
)
def test_timestamps_use_twelve_hour_format(spark, hours, printed):
    assert (
        spark.range(1)
        .select(printed_time(time_literal(at(hours * 3600 + 5))))
        .first()[0]
        == f"21-03-28 {printed}"
    )


def test_pre_epoch_timestamps_are_floored_to_hour(spark):
    timestamp = F.expr("TIMESTAMP_NTZ '1969-12-31 23:59:59.999999'")
    assert tuple(
        spark.range(1)
        .select(to_epoch_micros(timestamp), to_epoch_micros(hour_start(timestamp)))
        .first()
    ) == (-1, -3.6e9)


def test_scores(spark, lexicon):
    cases = {
        ("en", "good GOOD bad"): 1,
        ("en", "like like"): 0,
        ("en", "sharp"): 1,
        ("en", "great café all-round fine meh"): 0,
        ("en", None): 0,
        ("en", "good,kind ,good  ,"): 0,
        ("it", "bad awful"): 1,
        ("pt", "good ruim"): -2,
    }
    unscored = [("br", "bom"), ("EN", "good")]
    posts = [
        post(post_id, text, lang=lang)
        for post_id, (lang, text) in enumerate([*cases, *unscored])
    ]
    scored = score_deliveries(make_df(spark, "posts", posts), lexicon)
    assert collect_sorted_rows(scored, "post_id", "score") == list(
        enumerate(cases.values())
    )


def test_language_can_be_added_without_code_changes(spark):
    lexicon = Lexicon(make_df(spark, "word_lists", WORD_LISTS), {"es-MX": "es"})
    posts = make_df(spark, "posts", [post(1, "good", lang="es-MX"), post(2, "good")])
    assert collect_sorted_rows(
        scored_posts(posts, lexicon), "post_id", "lang", "score"
    ) == [(1, "es", 1)]


def test_post_is_scored_from_first_delivery_only(spark, lexicon):
    posts = [
        post(1, "good", 0, lang="fr"),
        post(1, "good", 1),
        post(2, None, 0),
        post(2, "bad", 1),
    ]
    assert collect_sorted_rows(
        scored_posts(make_df(spark, "posts", posts), lexicon), "post_id", "score"
    ) == [(2, 0)]


def test_report_counts_distinct_pairs_and_includes_post_in_twelve_windows(
    spark, lexicon
):
    texts = [
        "covid good good #a",
        "covid good good #a",
        "covid bad #b",
        "covid good bad #neutral",
        "covid good",
    ]
    posts = make_df(
        spark, "posts", [post(post_id, text) for post_id, text in enumerate(texts)]
    )
    window_ends = [at(5 * step) for step in range(1, 13)]
    assert collect_sorted_rows(build_tracked_report(posts, lexicon)) == [
        ("en", end, 2, 1) for end in window_ends
    ]
    assert collect_sorted_rows(build_weighted_report(posts, lexicon)) == [
        ("en", end, 3, 3, 2, 1) for end in window_ends
    ]
