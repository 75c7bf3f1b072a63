"""Builds the argument parser from command signatures and runs the selected command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from moodring.catalog import named_queries
from moodring.cli.commands import COMMANDS
from moodring.cli.live_jobs import LIVE_JOBS
from moodring.cli.stored_tables import STORED_TABLES
from moodring.session import build_session
from moodring.sources.feed import FEED_FORMATS
from moodring.workspace import scratch_space

POSITIONALS = {
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of the queries that 'list' shows",
    },
    "job": {
        "choices": LIVE_JOBS,
        "metavar": "JOB",
        "help": "one of the live jobs that 'list' shows",
    },
    "table": {"choices": STORED_TABLES},
}

OPTIONS = {
    "tables": {"help": "folder that holds <table>.parquet"},
    "output": {"help": "folder for the results"},
    "store": {"help": "the output folder of the job that keeps the table"},
    "source": {"help": "folder in which the feed's files arrive"},
    "source_format": {
        "choices": FEED_FORMATS,
        "help": "form of the feed's files (default: %(default)s)",
    },
    "word_lists": {
        "help": "folder of <kind>-words-<lang>.dat files, or a table named *.parquet"
    },
    "terms": {"nargs": "+", "help": "terms to track (default: %(default)s)"},
    "window_minutes": {
        "type": int,
        "help": "length of the sliding window (default: %(default)s)",
    },
    "batch_seconds": {
        "type": int,
        "help": "time between batches and between windows (default: %(default)s)",
    },
    "disorder_seconds": {
        "type": int,
        "help": "how far the feed may be out of order (default: %(default)s)",
    },
    "max_files_per_batch": {
        "type": int,
        "help": "limits a batch while a backlog is worked off",
    },
    "once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "console": {
        "action": "store_true",
        "help": "also print the lines of the jobs report and rankings",
    },
    "wait_for_feed": {
        "action": "store_true",
        "help": "keep windows open while the feed is silent",
    },
    "track_terms": {"help": "Parquet table of topics and their terms"},
    "at": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has an offset (default: now)",
    },
    "edits": {"help": "Parquet table of word-list edits"},
    "model": {"help": "folder that 'train' has written"},
    "sentence_model": {"help": "Parquet table of (lang, word, word_role, valence)"},
    "dump": {"help": "the folder 'dump' in the output of the job batch-dump"},
    "stretch": {
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("START", "END"),
        "help": "times of arrival",
    },
    "archive": {
        "help": "folder of JSON line files, or a table of lines named *.parquet"
    },
    "days": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "days to replace",
    },
    "console_lines": {"help": "Parquet table of captured lines"},
    "capture_runs": {"help": "Parquet table of captured runs"},
    "posts": {"help": "Parquet table of posts"},
    "notices": {
        "help": "Parquet table of deletion notices, or the folder in which they arrive"
    },
    "labels": {"help": "Parquet table of human labels"},
}


def _add_command_parser(subparsers, command: Callable[..., None]) -> None:
    summary = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name in POSITIONALS:
            parser.add_argument(name, **POSITIONALS[name])
        elif name != "spark":
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **OPTIONS[name]
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subparser per command and one argument per parameter."""
    parser = argparse.ArgumentParser(
        prog="moodring", description="Sentiment analytics for short social posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the live jobs and the named queries."
    ).set_defaults(command=None)
    for command in COMMANDS:
        _add_command_parser(subparsers, command)
    return parser


def _print_summaries(command: str, functions: Mapping[str, Callable]) -> None:
    for name, function in functions.items():
        print(
            f"{command:6}{name:31}{inspect.getdoc(function).splitlines()[0]}".replace(
                "``", "'"
            )
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its scratch tables."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        _print_summaries(
            "live", {name: start_job for name, (start_job, _) in LIVE_JOBS.items()}
        )
        _print_summaries("query", named_queries())
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("moodring").setLevel(logging.INFO)
        spark = build_session()
        with scratch_space(spark):
            command(spark, **args)
