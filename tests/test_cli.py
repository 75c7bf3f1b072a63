"""End-to-end CLI tests, from argument parsing to output files."""

import inspect
import json
from typing import get_origin

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodring.catalog import named_queries
from moodring.cli.live_jobs import LIVE_JOBS, LiveOptions
from moodring.cli.main import main
from moodring.cli.stored_tables import STORED_TABLES
from moodring.plans.archive import open_report_table
from moodring.sources.tables import SCHEMAS, table_path
from tests.building import read_text_lines, post, collect_sorted_rows, write_tables


@pytest.fixture
def word_lists(tmp_path):
    lists_dir = tmp_path / "lists"
    lists_dir.mkdir()
    (lists_dir / "pos-words-en.dat").write_text("good\n")
    return lists_dir


def run(command: str) -> None:
    main(command.split())


def test_list_describes_every_live_job_and_query(capsys):
    run("list")
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in output_lines] == [*LIVE_JOBS, *named_queries()]
    assert all(line.endswith(".") for line in output_lines)


def test_live_report_applies_terms_window_and_batch_options(
    spark, tmp_path, word_lists, capsys
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    record = {
        "post_id": 1,
        "received_at": "2021-03-28T13:00:10",
        "lang": "en",
        "text": "Good vaccine #a",
    }
    (feed_dir / "posts.json").write_text(json.dumps(record))
    source_args = f"--source {feed_dir} --source-format json"
    run(f"keep-alive {source_args}")
    run(
        f"live report {source_args} --word-lists {word_lists} --output {tmp_path}/out "
        "--terms flu VACCINE --window-minutes 2 --batch-seconds 60 --once --console"
    )
    assert capsys.readouterr().out.splitlines() == read_text_lines(
        tmp_path / "out/lines"
    )
    assert read_text_lines(tmp_path / "out/lines") == [
        "####en; 21-03-28 01:01:00; 1;1",
        "####en; 21-03-28 01:02:00; 1;1",
    ]


def test_live_job_reports_missing_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--word-lists"):
        run(f"live report --source {tmp_path} --output {tmp_path}")


def test_backfill_reads_archive_files_for_date_range(
    spark, tmp_path, word_lists, capsys
):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    posts = [
        {
            "id": day,
            "createdAt": day * 86_400_000,
            "lang": "en",
            "text": "covid good #a",
        }
        for day in range(3)
    ]
    (archive_dir / "lines.json").write_text(
        "\n".join([*map(json.dumps, posts), "not json"])
    )
    run(
        f"backfill --archive {archive_dir} --word-lists {word_lists} --output {tmp_path}/out --days 1970-01-02 1970-01-02"
    )
    assert capsys.readouterr().out == "skipped 1 invalid lines\n"
    daily_counts = (
        open_report_table(spark, f"{tmp_path}/out").read().groupBy("day").count()
    )
    assert [(day.isoformat(), n) for day, n in collect_sorted_rows(daily_counts)] == [
        ("1970-01-02", 12)
    ]


def test_query_writes_result(spark, sample_dir, tmp_path):
    run(f"query filter_funnel --tables {sample_dir} --output {tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "lang_group") == [
        ("br",),
        ("en",),
        ("it",),
        ("other",),
    ]


def test_batch_report_writes_same_lines_as_live_report(spark, tmp_path, word_lists):
    write_tables(tmp_path, posts=[post(1, "flu good #a"), post(2, "covid good #b")])
    run(
        f"report --posts {tmp_path}/posts.parquet --word-lists {word_lists} --output {tmp_path}/out "
        "--terms flu --batch-seconds 30"
    )
    output_lines = read_text_lines(tmp_path / "out/version=1/lang=en")
    assert output_lines == [
        "####en; 21-03-28 02:00:30; 1;1",
        "####en; 21-03-28 02:01:00; 1;1",
    ]


def test_jobs_read_published_lexicon_and_reject_directory_without_word_lists(
    spark, tmp_path, word_lists
):
    write_tables(tmp_path, posts=[post(1)])
    run(f"load-word-lists --word-lists {word_lists} --output {tmp_path}/lexicon")
    report_command = f"report --posts {tmp_path}/posts.parquet --word-lists"
    run(f"{report_command} {word_lists} --output {tmp_path}/from-files")
    run(f"{report_command} {tmp_path}/lexicon --output {tmp_path}/from-table")
    assert (
        read_text_lines(tmp_path / "from-table")
        == read_text_lines(tmp_path / "from-files")
        != []
    )
    (tmp_path / "nothing").mkdir()
    with pytest.raises(ValueError, match="no word list"):
        run(f"{report_command} {tmp_path}/nothing --output {tmp_path}/unused")


def test_raw_archive_writes_verbatim_lines_exactly_once_across_restart(spark, tmp_path):
    # Synthetic test messages.
    expected_lines = [
        f'{{"id":0,"id":{n},"createdAt":0,"text":"\\u0043ovid","unknown":[{{"x":1.50}}]}}'
        for n in (1, 2)
    ]
    skipped_lines = [
        '{"id":3,"createdAt":0,"text":"flu"}',
        '{"id":"4","createdAt":0,"text":"covid"}',
        "covid {",
        "",
    ]
    (tmp_path / "feed").mkdir()
    for index, line in enumerate(expected_lines):
        (tmp_path / f"feed/{index}.json").write_text("\n".join([line, *skipped_lines]))
        run(f"live raw-archive --source {tmp_path}/feed --output {tmp_path}/out --once")
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/out/archive")) == [
        (line,) for line in expected_lines
    ]
    run(f"ingest --archive {tmp_path}/out/archive --output {tmp_path}/store")
    assert collect_sorted_rows(
        STORED_TABLES["ingested-posts"](spark, f"{tmp_path}/store"), "post_id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("job", LIVE_JOBS)
def test_live_job_arguments_match_type_annotations(spark, sample_dir, job):
    tables = {
        "--word-lists": "word_lists",
        "--edits": "word_list_edits",
        "--track-terms": "track_terms",
    }
    tables["--notices"] = "post_deletions"
    paths = {
        "--model": "model",
        **{option: table_path(sample_dir, name) for option, name in tables.items()},
    }
    start_job, build_args = LIVE_JOBS[job]
    signature = inspect.signature(start_job)
    bound = signature.bind(
        None, None, *build_args(LiveOptions(spark, ["flu"], 1, 5, False, paths))
    )
    for name, value in list(bound.arguments.items())[2:]:
        annotation = signature.parameters[name].annotation
        assert isinstance(value, get_origin(annotation) or annotation), name


def test_export_excludes_deleted_posts(spark, tmp_path):
    write_tables(
        tmp_path,
        posts=[post(1), post(2), post(2, second=5)],
        post_deletions=[{"post_id": 1}],
    )
    run(f"store-posts --posts {tmp_path}/posts.parquet --output {tmp_path}/store")
    run(
        f"delete-posts --notices {tmp_path}/post_deletions.parquet --output {tmp_path}/store"
    )
    run(f"export posts --store {tmp_path}/store --output {tmp_path}/plain")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/plain"), "post_id") == [
        (2,)
    ]


@pytest.mark.parametrize("table", STORED_TABLES)
def test_stored_table_is_empty_before_first_job_run(spark, tmp_path, table):
    assert STORED_TABLES[table](spark, str(tmp_path)).isEmpty()


def test_scores_posts_with_external_sentence_model(spark, tmp_path, word_lists):
    write_tables(tmp_path, posts=[post(1, "hardly good")])
    model = {
        "lang": ["en", "en"],
        "word": ["hardly", "good"],
        "word_role": ["negator", "plain"],
    }
    pq.write_table(
        pa.table(model | {"valence": pa.array([0, 90], pa.int32())}),
        tmp_path / "model.parquet",
    )
    run(
        f"score-sentences --posts {tmp_path}/posts.parquet --word-lists {word_lists} "
        f"--sentence-model {tmp_path}/model.parquet --output {tmp_path}/out"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "model_score", "list_score", "agree"
    ) == [(-90, 1, False)]


# Each entry holds the commands to run in order and a glob for the last command's expected output file.
ROUTINES = {
    "lexicon": (["load-word-lists {lists} --output {out}"], "version=1/*.parquet"),
    "edits": (
        ["edit-word-lists {lists} --edits {word_list_edits} --output {out}"],
        "files/*/pos-words-en.dat/*.txt",
    ),
    "ingest": (
        [
            "ingest --archive {archive_lines} --output {store}",
            "export quarantine --store {store} --output {out}",
        ],
        "*.parquet",
    ),
    "compact": (
        ["compact --archive {archive_lines} --output {out}"],
        "version=1/posts/day=*/lang=en/*.gz",
    ),
    "captures": (
        [
            "extract-captures --console-lines {console_lines} --capture-runs {capture_runs} --output {out}"
        ],
        "version=1/reports/site=*/lang=en/*.txt",
    ),
    "texts": (["export-texts --posts {posts} --output {out}"], "version=1/*.txt"),
    "late posts": (
        [
            "publish-report --posts {posts} {lists} --output {out}",
            "merge-late --posts {posts} {lists} --output {out}",
        ],
        "report/series-*/commit-1/*.parquet",
    ),
    "scores": (
        [
            "store-scores --posts {posts} {lists} --output {out}",
            "rescore --posts {posts} {lists} --output {out}",
        ],
        "series-*/commit-1/*.parquet",
    ),
    "classifier": (
        [
            "train --posts {posts} {lists} --labels {post_labels} --output {store}",
            "live class-counts --source {posts}* --model {store} --output {out} --once",
            "compact-tables --store {out}",
        ],
        "class_counts/series-*/commit-0/*.parquet",
    ),
    "retractions": (
        [
            "live retractions --source {posts}* --notices {post_deletions}* {lists} --output {store} --once",
            "export retractions --store {store} --output {out}",
        ],
        "*.parquet",
    ),
    "dump": (
        [
            "live batch-dump --source {posts}* --output {store} --once",
            "manifest --dump {store}/dump --output {out}",
        ],
        "version=1/*.parquet",
    ),
    "restore": (
        [
            "live batch-dump --source {posts}* --output {store} --once",
            "restore --dump {store}/dump --stretch 2021-06-30T00:00 2021-06-30T12:00 --output {out}",
        ],
        "*.parquet",
    ),
}


@pytest.mark.parametrize("routine", ROUTINES)
def test_commands_write_expected_output_files(spark, sample_dir, tmp_path, routine):
    commands, expected_glob = ROUTINES[routine]
    tables = {name: table_path(sample_dir, name) for name in SCHEMAS}
    format_args = {
        "lists": f"--word-lists {tables['word_lists']}",
        "store": tmp_path / "store",
        "out": tmp_path / "out",
    }
    for command in commands:
        run(command.format(**tables, **format_args))
    assert any(format_args["out"].glob(expected_glob))
