"""Test the output timing and failure recovery of the streaming jobs."""

import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodring.learning.naive_bayes import save_model, train
from moodring.limits import INLINE_ROWS
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.windows import SlidingWindow
from moodring.plans.archive import (
    IngestedArchive,
    backfill_report,
    compact_archive,
    open_report_table,
)
from moodring.plans.reports import build_tracked_report
from moodring.session import session_settings
from moodring.sinks.keyed_table import KeyedTable
from moodring.sources.archive import read_archive_files
from moodring.sources.feed import END_OF_FEED, read_feed, send_keep_alive
from moodring.sources.tables import SCHEMAS
from moodring.streaming import (
    archiving,
    classification,
    console,
    feeds,
    monitors,
    redeliveries,
    replies,
    reports,
    retractions,
    upserts,
)
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun
from tests.building import (
    make_arrow_table,
    at,
    make_df,
    read_text_lines,
    post,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows


class LiveJobHarness:
    """Manage a streaming job's source and output directories, restarting the job for each micro-batch."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.source = base_dir / "feed"
        self.output = base_dir / "output"
        self.source.mkdir()

    def deliver(self, *posts: dict) -> None:
        staging_path = self.source / "_arriving"
        pq.write_table(make_arrow_table("posts", list(posts)), staging_path)
        staging_path.rename(self.source / f"{time.time_ns()}.parquet")

    def keep_alive(self, until=END_OF_FEED) -> None:
        send_keep_alive(self.spark, str(self.source), until)

    def run(self, job, *args) -> LiveRun:
        run = LiveRun(self.spark, str(self.output), batch_seconds=None)
        job(read_feed(self.spark, str(self.source)), run, *args)
        run.wait()
        return run


@pytest.fixture
def live(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield LiveJobHarness(spark, tmp_path)


def fail_after(monkeypatch, target, method_name: str) -> None:
    """Patch a method to raise after it completes, simulating a crash just before the batch is committed."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        raise OSError("made-up crash")

    monkeypatch.setattr(target, method_name, call_then_raise)


def wait_until(condition, run: LiveRun) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline and not any(
            query.awaitTermination(0.1) for query in run.queries
        )


def test_report_emits_while_running_and_any_post_advances_watermark(
    spark, live, lexicon
):
    run = LiveRun(spark, str(live.output), batch_seconds=1, ticks_in_silence=False)
    reports.start_report(read_feed(spark, str(live.source)), run, lexicon)
    try:
        live.deliver(post(1, "COVID bad #a", 1), post(2, "untracked", 16, lang="ja"))
        wait_until(lambda: any(live.output.glob("lines/*/batch=*")), run)
        assert read_text_lines(live.output / "lines") == [
            "####en; 21-03-28 02:00:05; 1;-1",
            "####en; 21-03-28 02:00:10; 1;-1",
        ]
    finally:
        run.stop()


def test_console_keeps_printing_while_feed_is_idle(spark, live, lexicon, capsys):
    run = LiveRun(spark, str(live.output), batch_seconds=1, disorder_seconds=0)
    stdout_lines = []

    def read_english_lines() -> list[str]:
        stdout_lines.extend(capsys.readouterr().out.splitlines())
        return [line for line in stdout_lines if line and "sentiment" not in line]

    console.start_console_ticks(
        read_feed(spark, str(live.source)), run, lexicon, window=SlidingWindow(3, 3)
    )
    idle_line, pair_line = (
        "English in last 0.05 min. (0 total):",
        "Score: 1 ( 1 tweets) - Hashtag: #a",
    )
    try:
        wait_until(read_english_lines, run)
        live.deliver(post(1))
        wait_until(lambda: pair_line in read_english_lines()[:-1], run)
    finally:
        run.stop()
    lines = read_english_lines()
    context_lines = lines[lines.index(pair_line) - 3 : lines.index(pair_line) + 2]
    assert context_lines == [
        idle_line,
        "####en; 21-03-28 02:00:03; 1;1",
        "English in last 0.05 min. (1 total):",
        pair_line,
        idle_line,
    ]


def test_report_is_exactly_once_after_crash_between_sink_writes(
    live, lexicon, monkeypatch
):
    live.deliver(post(1))
    live.keep_alive(at(35))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        fail_after(patched, LiveRun, "write_batch")
        live.run(reports.start_report, lexicon)
    live.deliver(post(2, "covid bad #b", 40))
    live.keep_alive()
    report = live.run(reports.start_report, lexicon).read(
        "report", reports.REPORT_SCHEMA
    )
    assert [
        n_pairs for _, n_pairs in collect_sorted_rows(report, "window_end", "n_pairs")
    ] == [1] * 8 + [2] * 4 + [1] * 8
    assert read_text_lines(live.output / "lines") == [
        line for _, line in collect_sorted_rows(report, "window_end", "line")
    ]


def test_accepts_slightly_out_of_order_rows_and_quarantines_late_rows(live, caplog):
    for second in (104, 99, 64):
        live.deliver(post(second, second=second))
        live.run(reports.start_volume)
    assert caplog.text.count("already closed") == 1
    live.keep_alive()
    run = live.run(reports.start_volume)
    assert (
        sum(
            n_rows
            for (n_rows,) in collect_sorted_rows(
                run.read("volume", reports.VOLUME_SCHEMA), "n_rows"
            )
        )
        == 2 * 12
    )
    assert collect_sorted_rows(
        run.read("out_of_order", "post_id BIGINT, text STRING")
    ) == [(64, "covid good #a")]


def test_rankings_are_printed_in_order_under_a_header(live, lexicon, capsys):
    live.deliver(
        *(post(n, f"covid bello #{min(n, 11):02}", lang="it") for n in range(13))
    )
    live.keep_alive(at(10))
    live.run(partial(reports.start_rankings, console=True), lexicon)
    assert capsys.readouterr().out.splitlines() == read_text_lines(
        live.output / "lines"
    )
    assert read_text_lines(live.output / "lines") == [
        "Italian sentiment in last 1 min. (12 total):",
        "Score: 1 ( 2 tweets) - Hashtag: #11",
        *(f"Score: 1 ( 1 tweets) - Hashtag: #{n:02}" for n in range(9)),
    ]


def test_pair_files_are_written_to_one_directory_per_language(live, lexicon):
    live.deliver(post(1), post(2), post(3, "covid ruim #a", lang="pt"))
    live.keep_alive(at(10))
    live.run(reports.start_pair_files, lexicon)
    assert {
        lang: read_text_lines(live.output / f"output-{lang}")
        for lang in ("en", "it", "br")
    } == {
        "en": ["(21-03-28 02:00:05,4,2)"],
        "it": [],
        "br": ["(21-03-28 02:00:05,2,-2)"],
    }


def test_scored_feed_prints_a_line_per_delivery(live, lexicon):
    live.deliver(
        post(1, "covid good\nmore"), post(2, "covid bad"), post(3, "#covid the")
    )
    live.run(feeds.start_scored_feed, lexicon)
    assert read_text_lines(live.output / "lines") == [
        "[  0 ] covid good...",
        "[ -1 ] covid bad...",
    ]


def test_future_dated_post_does_not_close_windows(live, lexicon):
    live.deliver(post(1, second=0), post(2, second=110, created_at=at(9000)))
    live.run(reports.start_event_time_report, lexicon)
    live.deliver(
        post(3, second=120, created_at=at(0)),
        post(4, second=120.000001, created_at=at(0)),
    )
    live.keep_alive(at(131))
    run = live.run(reports.start_event_time_report, lexicon)
    assert collect_sorted_rows(
        run.read("report", reports.EVENT_TIME_REPORT_SCHEMA), "window_end", "n_posts"
    ) == [(at(5), 2)]
    assert collect_sorted_rows(run.read("late", "post_id BIGINT")) == [(4,)]


def test_redelivery_filter_emits_immediately_and_evicts_expired_state(live):
    live.deliver(post(1), post(1), post(1, second=9))
    deduplicated = live.run(redeliveries.start_redelivery_filter).read(
        "passed", redeliveries.DEDUPLICATED_POSTS_SCHEMA
    )
    assert collect_sorted_rows(deduplicated, "received_at") == [(at(0),)]
    live.keep_alive(at(3 * 3600))
    progress = live.run(redeliveries.start_redelivery_filter).queries[0].lastProgress
    assert progress["stateOperators"][0]["numRowsTotal"] == 0


def test_redelivery_filter_runs_no_extra_count_job(spark, live):
    live.deliver(post(1), post(1), post(2))
    with session_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        (query,) = live.run(redeliveries.start_redelivery_filter).queries
    # Four jobs: the deduplication decisions, one broadcast each for unique and duplicated posts, and the write.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 4


def test_redelivery_filter_handles_nulls_duplicates_empty_batch_and_crash(
    live, monkeypatch
):
    null_post = post(1, None, lang=None)
    live.deliver(null_post, null_post, post(2, ""))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        fail_after(patched, LiveRun, "write_batch")
        live.run(redeliveries.start_redelivery_filter)
    live.keep_alive(at(60))
    live.run(redeliveries.start_redelivery_filter)
    live.deliver(post(1, "remembered", 3600), post(2, "forgotten", 3601))
    deduplicated = live.run(redeliveries.start_redelivery_filter).read(
        "passed", redeliveries.DEDUPLICATED_POSTS_SCHEMA
    )
    assert collect_sorted_rows(deduplicated, "post_id", "lang", "text") == [
        (1, None, None),
        (2, "en", ""),
        (2, "en", "forgotten"),
    ]
    assert len(list(live.output.glob("passed/*/batch=*"))) == 2


def test_running_stream_applies_word_list_edits(spark, live, lexicon):
    edits = []
    run = LiveRun(spark, str(live.output), batch_seconds=1)
    feed = read_feed(spark, str(live.source))
    feeds.start_scores_with_edits(
        feed, run, lexicon, lambda: make_df(spark, "word_list_edits", edits)
    )
    try:
        live.deliver(post(1, "sunny", 0))
        run.queries[0].processAllAvailable()
        edits.append(
            {
                "edit_id": 1,
                "edited_at": at(9),
                "lang": "en",
                "kind": "pos",
                "word": "sunny",
                "edit_op": "add",
            }
        )
        live.deliver(post(2, "sunny", 8), post(3, "sunny", 9))
        run.queries[0].processAllAvailable()
    finally:
        run.stop()
    scores = run.read("scores", feeds.VERSIONED_SCORES_SCHEMA)
    assert collect_sorted_rows(scores, "post_id", "score", "list_version") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
    ]


def test_archive_is_append_only_and_compressed(spark, live):
    live.deliver(post(1))
    live.run(archiving.start_json_archive)
    existing_files = {
        file: file.read_bytes() for file in (live.output / "archive").glob("part-*")
    }
    live.deliver(post(2))
    run = live.run(archiving.start_json_archive)
    assert existing_files and all(
        file.suffix == ".gz" and file.read_bytes() == content
        for file, content in existing_files.items()
    )
    assert collect_sorted_rows(
        archiving.read_json_archive(spark, run.path("archive")), "post_id"
    ) == [(1,), (2,)]


def test_batch_archive_jobs_read_streaming_archive_output(
    spark, live, lexicon, tmp_path
):
    live.deliver(
        post(1, repost_of_id=7, place={"country_code": "XA"}),
        post(1, second=9),
        post(2, "covid bad\n#b"),
    )
    lines = read_archive_files(
        spark, live.run(archiving.start_json_archive).path("archive")
    )
    assert collect_sorted_rows(
        compact_archive(lines, f"{tmp_path}/compacted"), "n_posts", "n_dropped"
    ) == [(2, 1)]
    ingested = IngestedArchive(spark, f"{tmp_path}/ingested")
    ingested.ingest(lines)
    posts = collect_sorted_rows(
        ingested.posts(), "post_id", "created_at", "repost_of_id", "country_code"
    )
    assert posts == [
        (1, at(0), 7, "XA"),
        (1, at(9), None, None),
        (2, at(0), None, None),
    ]
    assert (
        ingested.quarantine().isEmpty()
        and backfill_report(lines, lexicon, f"{tmp_path}/report") == 0
    )
    assert (
        collect_sorted_rows(
            open_report_table(spark, f"{tmp_path}/report").read(), "score_sum"
        )
        == [(1,)] * 12
    )


def test_dump_round_trips_posts_in_time_range(spark, live):
    posts = [
        post(n, 'covid\r\n\t"x"', second)
        for n, second in enumerate([0, 3599.999999, 3600, 3605, 9000])
    ]
    live.deliver(*posts)
    dump_path = live.run(archiving.start_batch_dump).path("dump")
    assert len(read_text_lines(dump_path)) == len(posts)
    posts_in_range = archiving.read_dump(spark, dump_path, (at(3595), at(3605)))
    assert collect_sorted_rows(
        posts_in_range.drop("batch_name")
    ) == collect_sorted_rows(make_df(spark, "posts", posts[1:3]))


def test_upsert_is_idempotent_on_batch_retry(live, lexicon, monkeypatch):
    live.deliver(post(1))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        fail_after(patched, KeyedTable, "upsert")
        live.run(upserts.start_hashtag_total_upserts, lexicon)
    live.deliver(post(2))
    totals = upserts.hashtag_total_table(
        live.run(upserts.start_hashtag_total_upserts, lexicon)
    )
    assert collect_sorted_rows(totals.read(), "hashtag", "n_positive") == [("#a", 2)]


def test_reply_is_matched_exactly_once_after_crash(live, lexicon, monkeypatch):
    live.deliver(post(2, "bad", 0, reply_to_id=1))
    live.run(replies.start_reply_matching, lexicon)
    live.deliver(post(1, "good", 1800))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        fail_after(patched, KeyedTable, "upsert")
        live.run(replies.start_reply_matching, lexicon)
    matches = live.run(replies.start_reply_matching, lexicon).read(
        "matches", replies.MATCHES_SCHEMA
    )
    assert collect_sorted_rows(matches) == [(2, 1, -1, 1, "opposite", -1_800_000_000)]


def test_alert_is_emitted_as_soon_as_minute_window_closes(live, lexicon):
    baseline_posts = [post(n, ["good", "bad"][n % 2], n) for n in range(20)]
    live.deliver(*baseline_posts, post(20, "bad bad bad", 60))
    live.keep_alive(at(125))
    live.run(monitors.start_mood_alerts, lexicon)
    alerts = live.run(monitors.start_mood_alerts, lexicon).read(
        "alerts", monitors.MOOD_MINUTES_SCHEMA
    )
    assert collect_sorted_rows(alerts, "minute_start", "z", "alert") == [
        (at(60), -3.0, "down")
    ]


def test_burst_stays_open_across_restart_until_inactivity_timeout(live, lexicon):
    live.deliver(post(1, second=0))
    live.keep_alive(at(300))
    assert (
        live.run(monitors.start_hashtag_bursts, lexicon)
        .read("bursts", monitors.BURSTS_SCHEMA)
        .isEmpty()
    )
    live.deliver(post(2, second=300), post(3, second=610))
    bursts = live.run(monitors.start_hashtag_bursts, lexicon).read(
        "bursts", monitors.BURSTS_SCHEMA
    )
    assert collect_sorted_rows(bursts, "burst_start", "last_seen", "n_posts") == [
        (at(0), at(300), 2)
    ]


def test_decayed_moods_are_published_per_batch_and_persist_across_decay_epochs(
    live, lexicon
):
    """With a one-second half-life, each decay epoch lasts 960 seconds and one boundary falls at second 480."""
    steps = [
        (479, "good #a", (1, 1, 0)),
        (481, "bad #a", (1.25, 0.25, 1)),
        (9000, "bad #a", (1, 0, 1)),
    ]
    for second, text, expected in steps:
        live.deliver(post(second, text, second))
        moods = monitors.decayed_mood_table(
            live.run(monitors.start_decayed_moods, lexicon, 1)
        ).read()
        assert collect_sorted_rows(
            moods, "activity", "positive_mass", "negative_mass"
        ) == [pytest.approx(expected)]


def test_restarted_stream_keeps_original_model(spark, live, tmp_path):
    for post_id, gold in enumerate(["positive", "negative"]):
        examples = spark.createDataFrame(
            [("en", ["good"], gold)], "lang STRING, words ARRAY<STRING>, gold STRING"
        )
        save_model(train(examples), str(tmp_path / "model"))
        live.deliver(post(post_id), post(9, lang="it"))
        run = live.run(classification.start_classification, str(tmp_path / "model"))
    assert collect_sorted_rows(classification.class_count_table(run).read()) == [
        ("en", at(0), 2, 0, 0)
    ]


def test_deleted_post_is_retracted_regardless_of_arrival_order(
    spark, live, lexicon, tmp_path
):
    def run_and_collect_totals(
        posts: list[dict], deletions: dict[int, int]
    ) -> list[tuple]:
        live.deliver(*posts)
        rows = [
            {"post_id": post_id, "notified_at": at(second)}
            for post_id, second in deletions.items()
        ]
        make_df(spark, "post_deletions", rows).write.mode("append").parquet(
            f"{tmp_path}/notices"
        )
        stream = spark.readStream.schema(SCHEMAS["post_deletions"]).parquet(
            f"{tmp_path}/notices"
        )
        run = live.run(retractions.start_retractions, lexicon, stream)
        return collect_sorted_rows(
            retractions.retracted_total_table(run).read().drop("lang", "hashtag")
        )

    assert run_and_collect_totals(
        [post(1, "good #a"), post(2, "good good #a")], {3: 5}
    ) == [(2, 0, 0, 3, 0)]
    assert run_and_collect_totals(
        [post(3, "bad #a", 5), post(2, "bad #b", 6)], {1: 9, 77: 9}
    ) == [(1, 1, 1, 2, 1)]
    assert run_and_collect_totals([post(1, "good #a", 20)], {1: 0, 3: 30}) == [
        (1, 0, 2, 2, 0)
    ]


@pytest.mark.parametrize("job", ["pair-files", "topic-report", "hashtag-bursts"])
def test_word_lists_and_terms_can_cross_inline_limit_between_runs(
    spark, live, lexicon, job
):
    terms = make_df(
        spark, "track_terms", [{"term_id": 1, "topic": "virus", "term": "covid"}]
    )
    start_job, args, output_name, n_rows = {
        "pair-files": (reports.start_pair_files, [], "pairs", 12),
        "topic-report": (reports.start_topic_report, [terms], "report", 12),
        "hashtag-bursts": (monitors.start_hashtag_bursts, [], "bursts", 1),
    }[job]
    for post_id, limit in enumerate(["1000", "0", "1000"]):
        live.deliver(post(post_id))
        if post_id == 2:
            live.keep_alive()
        with session_settings(spark, {INLINE_ROWS.key: limit}):
            run = live.run(start_job, Lexicon(lexicon.entries), *args)
    assert (
        collect_sorted_rows(run.read(output_name, "n_posts BIGINT")) == [(3,)] * n_rows
    )


def test_minute_and_hour_windows_match_batch_report_with_equal_state_size(
    spark, sample_dir
):
    posts, lexicon = read_posts_and_lexicon(spark, sample_dir)
    n_state_rows = []
    for window in (SlidingWindow(60), SlidingWindow(3600)):
        run = replay(
            spark, sample_dir, partial(reports.start_report, window=window), lexicon
        )
        streaming_report = run.read("report", reports.REPORT_SCHEMA).drop("line")
        assert_same_rows(
            streaming_report,
            build_tracked_report(posts, lexicon, window=window).toArrow(),
        )
        n_state_rows.append(
            spark.read.parquet(run.handover("ticks").before(99).path).count()
        )
    assert n_state_rows[0] == n_state_rows[1]
