"""Tests for batch job outputs and rerun behavior."""

import gzip
import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from moodring.functions.json_values import allow_duplicate_keys
from moodring.plans.archive import (
    IngestedArchive,
    backfill_report,
    compact_archive,
    open_report_table,
)
from moodring.plans.archive_schema import count_fields
from moodring.plans.captures import extract_reports
from moodring.plans.corrections import PostStore, PublishedReport
from moodring.plans.posts import export_one_line_texts
from moodring.session import session_settings
from moodring.sinks.retention import list_superseded_paths
from moodring.sinks.versions import VersionedOutput
from moodring.sources.archive import parse_archive, read_archive_files
from tests.building import at, make_df, read_text_lines, post, collect_sorted_rows

DAY_MS = 86_400_000


def archive(spark, payloads: list):
    rows = [
        {"line_id": n, "file_name": "f", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "archive_lines", rows)


def line(post_id: int, day: int, text: str = "covid good #a", lang: str = "en") -> str:
    return json.dumps(
        {"id": post_id, "createdAt": day * DAY_MS + 1000, "lang": lang, "text": text}
    )


def test_archive_lines_are_parsed_strictly(spark):
    # Synthetic lines, most of them intentionally invalid.
    cases = {
        '{"id":"x","id":9223372036854775807,"createdAt":0,"user":{"id":1,"id":2}}': (
            "ok",
            2**63 - 1,
            2,
        ),
        ' {"\\u0069d":1,"createdAt":4000000000000,"user":{"id":1},"user":5}\t': (
            "ok",
            1,
            None,
        ),
        '{"id":1,"id":null,"createdAt":0}': ("bad_id", None, None),
        '{"ID":1,"createdAt":0}': ("bad_id", None, None),
        '{"id":1e2,"createdAt":0}': ("bad_id", None, None),
        '{"id":1,"createdAt":0.0}': ("bad_time", None, None),
        '{"id":1,"createdAt":0}] trailing': ("malformed", None, None),
        '{"id":1,"createdAt":0}{"id":2}': ("malformed", None, None),
        '{"id":1,"createdAt":0,}': ("malformed", None, None),
        '{"id":1,"createdAt":0,"x":NaN}': ("malformed", None, None),
        "{'id':1,'createdAt':0}": ("malformed", None, None),
    }
    with allow_duplicate_keys(spark):
        parsed_rows = collect_sorted_rows(
            parse_archive(archive(spark, list(cases))),
            "line_id",
            "status",
            "post_id",
            "user_id",
        )
    assert [row[1:] for row in parsed_rows] == list(cases.values())
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_fields_are_counted_once_per_line_at_any_depth(spark):
    payloads = [
        '{"a":"x","a":[[1,2.0],{"b":null},1e3]}',
        f'{{"a":[[{"9" * 50}]]}}',
        '{"a":NaN}',
        "[1]",
        None,
    ]
    assert collect_sorted_rows(count_fields(archive(spark, payloads))) == [
        ("a", "array", 2, 0),
        ("a[]", "array", 2, 0),
        ("a[]", "float", 1, 0),
        ("a[]", "object", 1, 0),
        ("a[].b", "null", 1, 0),
        ("a[][]", "float", 1, 0),
        ("a[][]", "integer", 2, 0),
    ]


def test_lines_exceeding_max_nesting_depth_are_counted(spark, tmp_path, caplog):
    nested_payloads = [
        f'{{"id":1,"createdAt":0,"k1234567890123":{"[" * depth}"[[{{"{"]" * depth}}}'
        for depth in (900, 12_000)
    ]
    counts = collect_sorted_rows(count_fields(archive(spark, nested_payloads)))
    assert counts[0] == ("", "too_deep", 1, 1) and counts[-1] == (
        "k1234567890123" + "[]" * 900,
        "string",
        1,
        0,
    )
    IngestedArchive(spark, str(tmp_path)).ingest(archive(spark, nested_payloads))
    assert "1 lines nest deeper" in caplog.text


def test_archive_line_ids_follow_file_name_order(spark, tmp_path):
    (tmp_path / "b.json").write_text("four\nfive")
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"one\n\nthree\n"))
    lines_df = read_archive_files(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_id", "payload") == list(
        enumerate(["one", "", "three", "four", "five"], 1)
    )


def test_reingestion_adds_only_new_lines(spark, tmp_path):
    ingested_archive = IngestedArchive(spark, str(tmp_path))
    payloads = [line(1, 0), "cut {"]
    for batch in (payloads, payloads, [*payloads, line(2, 0)]):
        ingested_archive.ingest(archive(spark, batch))
    assert collect_sorted_rows(ingested_archive.posts(), "line_id", "post_id") == [
        (0, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(
        ingested_archive.quarantine(), "line_id", "status", "payload"
    ) == [(1, "malformed", "cut {")]


def test_lines_are_ingested_exactly_once_as_files_are_added_and_removed(
    spark, tmp_path
):
    ingested_archive = IngestedArchive(spark, f"{tmp_path}/table")

    def write_and_ingest(
        relative_path: str, post_ids: range, max_partition_bytes: int
    ) -> None:
        file = tmp_path / relative_path
        file.parent.mkdir(exist_ok=True)
        file.write_text("\n".join(line(post_id, 0) for post_id in post_ids))
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
        ):
            ingested_archive.ingest(read_archive_files(spark, str(file.parent)))

    write_and_ingest("first/h02.json", range(10, 20), 200)
    write_and_ingest("first/h01.json", range(10), 10_000)
    (tmp_path / "first/h01.json").unlink()
    write_and_ingest("first/h03.json", range(20, 30), 300)
    write_and_ingest("second/h02.json", range(30, 40), 10_000)
    assert collect_sorted_rows(ingested_archive.posts(), "post_id", "line_id") == [
        (n, n % 10 + 1) for n in range(40)
    ]


def test_archive_without_valid_lines_does_not_overwrite_output(
    spark, tmp_path, lexicon
):
    valid_df = archive(spark, [line(1, 0)])
    invalid_df = archive(spark, ['{"post_id":1}'])
    day = date(1970, 1, 1)
    backfill_report(valid_df, lexicon, f"{tmp_path}/report")
    compact_archive(valid_df, f"{tmp_path}/compacted")
    with pytest.raises(ValueError, match="is valid"):
        backfill_report(invalid_df, lexicon, f"{tmp_path}/report", (day, day))
    with pytest.raises(ValueError, match="is valid"):
        compact_archive(invalid_df, f"{tmp_path}/compacted")
    assert open_report_table(spark, f"{tmp_path}/report").read().count() == 12


def test_backfill_includes_last_minute_of_previous_day(spark, tmp_path, lexicon):
    previous_day_post = json.dumps(
        {"id": 1, "createdAt": DAY_MS - 60_000, "lang": "en", "text": "covid good #a"}
    )
    backfill_report(
        archive(spark, [previous_day_post]),
        lexicon,
        str(tmp_path),
        (date(1970, 1, 2), date(1970, 1, 2)),
    )
    assert collect_sorted_rows(
        open_report_table(spark, str(tmp_path)).read(), "day", "n_pairs"
    ) == [(date(1970, 1, 2), 1)]


def test_backfill_overwrites_only_target_days_and_counts_skipped_lines(
    spark, tmp_path, lexicon
):
    output_path = str(tmp_path)
    first_batch = [
        line(1, 0),
        line(2, 1),
        line(3, 1, "covid bom #a", "pt"),
        line(4, 2),
        None,
        "{}",
    ]
    assert backfill_report(archive(spark, first_batch), lexicon, output_path) == 2
    second_batch = [line(1, 0, "covid bad #a"), line(2, 1, "covid bad #a")]
    backfill_report(
        archive(spark, second_batch),
        lexicon,
        output_path,
        (date(1970, 1, 2), date(1970, 1, 3)),
    )
    daily_scores_df = (
        open_report_table(spark, output_path)
        .read()
        .select("day", "lang", "score_sum")
        .distinct()
    )
    assert collect_sorted_rows(daily_scores_df) == [
        (date(1970, 1, 1), "en", 1),
        (date(1970, 1, 2), "en", -1),
    ]


def test_compaction_keeps_first_record_per_post_and_is_idempotent(spark, tmp_path):
    lines_df = archive(
        spark, [line(1, 0), line(1, 0, "again"), line(2, 1, lang=""), "junk"]
    )
    for _ in range(2):
        compact_archive(lines_df, str(tmp_path))
        version_path = Path(VersionedOutput(spark, str(tmp_path)).current())
        files = {
            file.parent.relative_to(version_path).as_posix(): file
            for file in version_path.rglob("*.gz")
        }
        assert {
            folder: gzip.decompress(file.read_bytes()).decode()
            for folder, file in files.items()
        } == {
            "posts/day=1970-01-01/lang=en": line(1, 0) + "\n",
            "posts/day=1970-01-02/lang=und": line(2, 1, lang="") + "\n",
        }
        assert collect_sorted_rows(
            spark.read.parquet(f"{version_path}/invalid"), "payload", "status"
        ) == [("junk", "malformed")]


def test_captured_reports_are_partitioned_by_site_and_language(spark, tmp_path):
    # Synthetic console output.
    console_lines = [
        "####en; 21-03-28 12:59:55; 2;-1",
        "WARN x",
        "####en; 21-03-28 01:00:00; 3;0",
        "####it; 21-03-28 01:",
    ]
    rows = [
        {"run_id": 1, "line_no": n, "line": text}
        for n, text in enumerate(console_lines)
    ]
    console_df = make_df(spark, "console_lines", rows)
    runs_df = make_df(
        spark, "capture_runs", [{"run_id": 1, "site": "local", "started_at": at(0)}]
    )
    extract_reports(console_df, runs_df, str(tmp_path))
    assert read_text_lines(tmp_path / "version=1/reports/site=local/lang=en") == [
        console_lines[0],
        console_lines[2],
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/version=1/damaged"), "line"
    ) == [(console_lines[3],)]


def test_text_export_has_one_record_per_line(spark, tmp_path):
    export_one_line_texts(
        make_df(spark, "posts", [post(1, "a\nb\r\nc"), post(2, ""), post(3, None)]),
        str(tmp_path),
    )
    assert sorted(read_text_lines(tmp_path)) == ["1\tab\rc", "2\t"]


def test_merging_late_posts_is_idempotent(spark, tmp_path, lexicon):
    report = PublishedReport(spark, str(tmp_path))
    report.publish(make_df(spark, "posts", [post(1, "good #a", 0)]), lexicon)
    late_posts_df = make_df(
        spark, "posts", [post(2, "good #a", 1), post(3, "bad bad #b", 30)]
    )
    expected = (
        [(1, 1, "unchanged")] * 6 + [(2, -1, "updated")] * 6 + [(1, -2, "inserted")] * 6
    )
    for _ in range(2):
        report.merge(late_posts_df, lexicon)
        assert collect_sorted_rows(report.read()) == [
            ("en", at(5 * step), *row) for step, row in enumerate(expected, 1)
        ]


def test_deleted_posts_are_not_reinserted_or_left_in_active_files(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    deletions_df = make_df(
        spark, "post_deletions", [{"post_id": post_id} for post_id in (1, 1, 4)]
    )
    store.add_posts(
        make_df(spark, "posts", [post(1, second=-90_000), post(2, repost_of_id=1)])
    )
    store.delete(deletions_df)
    store.add_posts(
        make_df(
            spark, "posts", [post(post_id, "again", 90_000) for post_id in (1, 2, 3, 4)]
        )
    )
    store.delete(deletions_df)
    stored_rows = collect_sorted_rows(
        store.read(), "post_id", "text", "original_deleted"
    )
    assert stored_rows == [(2, "covid good #a", True), (3, "again", False)]

    superseded_paths = tuple(list_superseded_paths(spark, str(tmp_path)))
    active_files = [
        str(file)
        for file in (tmp_path / "posts").rglob("*.parquet")
        if not str(file).startswith(superseded_paths)
    ]
    assert collect_sorted_rows(spark.read.parquet(*active_files), "post_id") == [
        (2,),
        (3,),
    ]


def test_correction_rewrites_only_affected_bucket(spark, tmp_path):
    def read_post_ids(version: int) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/posts/version={version}"), "post_id"
        )

    store = PostStore(spark, str(tmp_path), posts_per_bucket=3)
    store.add_posts(make_df(spark, "posts", [post(n, second=10) for n in range(12)]))
    store.delete(make_df(spark, "post_deletions", [{"post_id": 4}]))
    store.add_posts(make_df(spark, "posts", [post(20), post(0, "later", 11)]))
    store.add_posts(make_df(spark, "posts", [post(10, "earlier", 9)]))
    assert [read_post_ids(version) for version in (2, 3, 4)] == [
        [(3,), (5,)],
        [(20,)],
        [(9,), (10,), (11,)],
    ]
    stored_rows = collect_sorted_rows(store.read(), "post_id", "text")
    assert stored_rows == [
        (n, "earlier" if n == 10 else "covid good #a")
        for n in [*range(12), 20]
        if n != 4
    ]


def test_add_posts_scans_buckets_only_when_replacing_a_post(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    with patch.object(store, "_without", wraps=store._without) as scan_spy:
        store.add_posts(
            make_df(spark, "posts", [post(1, "first", 10), post(2, "first", 10)])
        )
        store.add_posts(
            make_df(spark, "posts", [post(1, "later", 11), post(3, "first", 11)])
        )
        assert scan_spy.call_count == 0
        store.add_posts(
            make_df(spark, "posts", [post(2, "earlier", 9), post(4, "first", 12)])
        )
        assert scan_spy.call_count == 1
    assert collect_sorted_rows(store.read(), "post_id", "text") == [
        (1, "first"),
        (2, "earlier"),
        (3, "first"),
        (4, "first"),
    ]


def test_post_store_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    post_with_nulls = post(1, None, lang=None)
    repost = post(2, "", repost_of_id=3)
    for posts, deleted_ids in [
        ([], []),
        (
            [post_with_nulls, post_with_nulls, post(1, "later", 1), repost, post(3)],
            [3, 3, None],
        ),
        ([], []),
    ]:
        store.add_posts(make_df(spark, "posts", posts))
        store.delete(
            make_df(
                spark,
                "post_deletions",
                [{"post_id": post_id} for post_id in deleted_ids],
            )
        )
    stored_rows = collect_sorted_rows(
        store.read(), "post_id", "lang", "text", "original_deleted"
    )
    assert stored_rows == [(1, None, None, False), (2, "en", "", True)]
