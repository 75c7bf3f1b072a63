"""Synthetic test tables with edge cases and deliberately malformed records."""

import json
import random
from datetime import datetime, timedelta

from tests.building import SENTENCE_MODEL, WORD_LISTS, at, post

FIRST_ID = 2**62

# Spelling variants of the test lexicon's words (one with the Kelvin sign), other tokens, and hashtags.
WORDS = (
    "good Good GOOD Kind bad awful sharp like the not bello il bom ruim de covid COVID xCovid19 "
    "good! good\n bad\tday all-round can't café ótimo great meh sunny sunny rain 😷 a\r\nb 100% a_b"
).split(" ") + [""]
HASHTAGS = ["#hot"] * 5 + ["#Hot", "#", "#b,", "#c", "#d", "#é", "#～", "#😷", "#p\n#q"]

# Gaps in seconds at and around the window, lateness, burst, reply and duplicate thresholds.
GAPS = [
    0,
    0.000001,
    5,
    59.999999,
    60,
    120,
    120.000001,
    300,
    300.000001,
    1800,
    1800.000001,
    3600,
    3600.000001,
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    posts = _make_random_posts(rng) + _make_edge_case_posts()
    post_ids = sorted({row["post_id"] for row in posts})
    return {
        "posts": posts,
        "word_lists": WORD_LISTS,
        "large_word_lists": WORD_LISTS * 2
        + [{"lang": "en", "kind": "pos", "word": None}],
        "word_list_edits": _make_edits(rng),
        "track_terms": _terms(),
        "post_labels": _make_labels(rng, post_ids),
        "post_deletions": [
            {"post_id": post_id, "user_id": 0, "notified_at": at(n * 200)}
            for n, post_id in enumerate([200, 201, 5, *rng.choices(post_ids, k=60)])
        ],
        "sentence_model": SENTENCE_MODEL,
        "archive_lines": _make_archive_lines(rng, posts),
        "capture_runs": [
            {"run_id": 1, "site": "local", "started_at": datetime(2021, 3, 28, 1, 0)},
            {
                "run_id": 2,
                "site": "cluster/b",
                "started_at": datetime(2021, 3, 28, 23, 0),
            },
        ],
        "console_lines": _make_console_lines(rng),
    }


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", "  ", "\t"])
    tokens = rng.choices(WORDS, k=rng.randint(1, 12)) + rng.choices(
        HASHTAGS, k=rng.randint(0, 5)
    )
    return " ".join(rng.sample(tokens, len(tokens)))


def _make_random_posts(rng: random.Random) -> list[dict]:
    """Generate skewed posts, about half from one author. Duplicate deliveries may differ in any non-key column."""
    posts = []
    for index in range(400):
        offset = rng.randrange(0, 9000, 5) if index % 2 else rng.randrange(0, 600)
        for delay in {0, *rng.choices(GAPS, k=rng.choice([0, 0, 0, 1, 2]))}:
            delivery = post(
                FIRST_ID + index,
                _text(rng),
                offset + delay,
                created_at=at(offset - rng.choice([*GAPS[:7], -20_000])),
                user_id=rng.choice([1, rng.randint(2, 12)]),
                lang=rng.choice(
                    ["en"] * 7 + ["it", "it", "pt", "pt", "br", "EN", "und", "", None]
                ),
                followers=rng.choice([None, -5, 0, 7, 2**31 - 1]),
                repost_of_id=rng.choice(
                    [None, None, None, FIRST_ID + rng.randint(-2, 9)]
                ),
                repost_of_user_id=rng.choice([None, rng.randint(1, 15)]),
                reply_to_id=rng.choice(
                    [None, FIRST_ID, FIRST_ID + index + rng.randint(-9, 1)]
                ),
                client_app=rng.choice([None, "", "app"]),
                place=rng.choice(
                    [
                        None,
                        {
                            "country_code": rng.choice([None, "XA", "XB"]),
                            "town": rng.choice([None, "", "T"]),
                        },
                    ]
                ),
            )
            posts += [delivery] * rng.choice([1] * 8 + [2, 3])
    return posts


def _make_edge_case_posts() -> list[dict]:
    """Build a deep reply thread, a hashtag chain, posts with many hashtags, a repost ring and boundary time gaps."""
    thread = [
        post(100 + n, "rain bad", 10 * n, reply_to_id=99 + n, user_id=n % 3)
        for n in range(40)
    ]
    hashtag_chain = [
        post(200 + n, f"#link{n // 2:02} #link{n // 2 + 1:02} sunny good", n)
        for n in range(40)
    ]
    multi_tag_posts = [
        post(300 + n, "covid good " + " ".join(f"#w{k}" for k in range(n, 12)), n)
        for n in range(3)
    ]
    offsets = [20_000 + sum(GAPS[: n + 1]) for n in range(len(GAPS))]
    gap_posts = [
        post(400 + n, "covid bad #spaced", offset, reply_to_id=399 + n)
        for n, offset in enumerate(offsets)
    ]
    duplicates = [
        post(500, "covid good #again " + "x" * 200, offset) for offset in offsets
    ]
    repost_ring = [
        post(
            600 + 10 * k + n,
            "good, but not very bad",
            999 * k + delay,
            user_id=50 + n,
            repost_of_id=k,
        )
        for k in range(3)
        for n, delay in enumerate([0, 60, 119, 179.000001, 180])
    ]
    return (
        thread + hashtag_chain + multi_tag_posts + gap_posts + duplicates + repost_ring
    )


def _make_edits(rng: random.Random) -> list[dict]:
    return [
        {
            "edit_id": edit_id,
            "edited_at": at(rng.randrange(-600, 6000, 300)),
            "lang": rng.choice(["en", "en", "br"]),
            "kind": rng.choice(["stop", "pos", "neg", "slang"]),
            "word": rng.choice(["good", "sharp", "like", "sunny", "good!", ""]),
            "edit_op": rng.choice(["add", "add", "remove", "remove", "ADD"]),
        }
        for edit_id in rng.sample(range(1000), 60)
    ]


def _terms() -> list[dict]:
    terms_by_topic = {
        "virus": ["COVID", "covid", "vid", None],
        "tone": ["good", "Good G", "", "ÓTIMO", "covid good #again"],
        "signs": ["%", "a_b", ".", "(", "\\", "😷", "covid"],
    }
    terms = [
        (topic, term)
        for topic, topic_terms in terms_by_topic.items()
        for term in topic_terms
    ]
    return [
        {"term_id": 50 - index, "topic": topic, "term": term}
        for index, (topic, term) in enumerate(terms)
    ]


def _make_labels(rng: random.Random, post_ids: list[int]) -> list[dict]:
    labels = ["positive", "positive", "neutral", "negative", "negative", None, "unsure"]
    return [
        {
            "post_id": post_id,
            "rater_id": 1,
            "label": rng.choice(labels),
            "labeled_at": at(0),
        }
        for post_id in rng.choices(post_ids, k=600)
    ]


def _make_archive_lines(rng: random.Random, posts: list[dict]) -> list[dict]:
    payloads = [
        None,
        "",
        "  ",
        "\t",
        "null",
        "[{}]",
        "{}",
        '{"id":1,"createdAt":0}x',
        '{"id":1,"createdAt":0},{}',
    ]
    for row in rng.sample(posts, 250):
        created_ms = int(
            (row["received_at"] - datetime(1970, 1, 1)).total_seconds() * 1000
        )
        record = {
            "id": rng.choice(
                [row["post_id"]] * 12 + [str(row["post_id"]), 1.0, 2**63, None]
            ),
            "createdAt": rng.choice(
                [created_ms] * 12
                + [str(created_ms), -1, 0, 4 * 10**12, 4 * 10**12 + 1, 2**62]
            ),
            "lang": rng.choice([row["lang"]] * 9 + [5, "a/b"]),
            "text": rng.choice([row["text"]] * 9 + [{"full": "covid good #a"}]),
            "user": rng.choice([{"id": 7}, {"id": "7"}, '{"id":7}', None]),
            "retweetedStatus": rng.choice(
                [None, {"id": -3, "tags": [[1.5, True], {"a": []}]}]
            ),
            "place": rng.choice([None, {"countryCode": "XA"}, {"countryCode": 1}, []]),
        }
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        payloads += [line if rng.random() < 0.9 else line[:-1]] * rng.choice([1, 1, 2])
    rng.shuffle(payloads)
    return [
        {"line_id": n, "file_name": f"file-{n // 40}", "payload": line}
        for n, line in enumerate(payloads)
    ]


def _make_console_lines(rng: random.Random) -> list[dict]:
    corruptions = [
        lambda line: f"[Stage 1:>]{line}",
        lambda line: line[:20],
        lambda line: f"{line}\n",
        lambda line: f"{line}{'0' * 18}",
        lambda line: line.replace("-03-28", "-02-30").replace("-03-29", "-13-01"),
        lambda line: f"{line[:17]}13{line[19:]}",
        lambda line: "WARN something else",
    ]
    rows = []
    for run_id, timestamp in [
        (1, datetime(2021, 3, 28, 1, 0)),
        (2, datetime(2021, 3, 28, 23, 0)),
        (3, at(0)),
    ]:
        lines = []
        for _ in range(90):
            timestamp += timedelta(
                seconds=rng.choice([0, 4, 5, 6, 7, 8, 13, 1800, 9000])
            )
            score = rng.choice([rng.randint(-9, 9), 10**18 - 1])
            line = f"####{rng.choice(['en', 'en', 'it'])}; {timestamp:%y-%m-%d %I:%M:%S}; {rng.randint(1, 9)};{score}"
            lines += [
                rng.choice(corruptions)(line) if rng.random() < 0.15 else line
            ] * rng.choice([1, 1, 1, 2])
        rows += [
            {"run_id": run_id, "line_no": 30_000 * n + 1, "line": line}
            for n, line in enumerate(lines)
        ]
    return rows
