"""Tests for feed source formats. All messages are synthetic, and some are deliberately malformed."""

import json
import os
from datetime import UTC

from moodring.sources.feed import read_feed, send_keep_alive
from moodring.sources.tables import POSTS
from moodring.streaming.run import LiveRun
from tests.building import at, make_df, post, collect_sorted_rows


def epoch_seconds(second: int) -> int:
    return int(at(second).replace(tzinfo=UTC).timestamp())


def test_parses_service_json_into_posts_and_keep_alives(spark, tmp_path):
    message = {
        "id": 2**63 - 1,
        "createdAt": epoch_seconds(0) * 1000,
        "lang": "en",
        "text": "covid good #a",
        "source": "app",
        "inReplyToStatusId": -1,
        "user": {"id": 1, "screenName": "made_up", "followersCount": 3},
        "place": {"countryCode": "XA", "name": "T"},
        "retweetedStatus": {"id": 5, "user": {"id": 6}},
    }
    file = tmp_path / "feed" / "messages.json"
    file.parent.mkdir()
    file.write_text(f"{json.dumps(message)}\n\nnot json\n")
    os.utime(file, (epoch_seconds(7), epoch_seconds(7)))
    send_keep_alive(spark, str(file.parent), at(9), "service-json")

    run = LiveRun(spark, str(tmp_path / "output"), batch_seconds=None)
    run.append_table(read_feed(spark, str(file.parent), "service-json"), "rows")
    run.wait()

    extra_fields = {
        "followers": 3,
        "client_app": "app",
        "repost_of_id": 5,
        "repost_of_user_id": 6,
    }
    expected_post = post(
        2**63 - 1,
        received_at=at(7),
        place={"country_code": "XA", "town": "T"},
        **extra_fields,
    )
    expected = [expected_post, *({"received_at": at(second)} for second in (7, 7, 9))]
    assert collect_sorted_rows(run.read("rows", POSTS)) == collect_sorted_rows(
        make_df(spark, "posts", expected)
    )
