"""Property-based tests of the text rules against a Python reference, using generated texts and word lists."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from moodring.operators.lexicon import Lexicon
from moodring.operators.scoring import (
    with_main_hashtag,
    with_score,
    with_score_and_counts,
)
from moodring.sources.word_lists import KINDS
from tests.building import make_df, post, collect_sorted_rows

# A small alphabet makes texts and word lists overlap. The comma, accent, tab and Kelvin sign cover edge cases.
WORDS = st.one_of(
    st.text("abk", min_size=1, max_size=2), st.text("abkB#,é\t\u212a", max_size=3)
)
LANGUAGES = st.sampled_from(["en", "it", "br"])
ENTRIES = st.lists(st.tuples(LANGUAGES, st.sampled_from(KINDS), WORDS), max_size=60)
TEXTS = st.lists(
    st.one_of(WORDS, st.sampled_from(["#a", "#b", "#B"])), max_size=12
).map(" ".join)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(ENTRIES, st.lists(st.tuples(LANGUAGES, TEXTS), min_size=20, max_size=40))
def test_scores_word_counts_and_main_hashtags(session, entries, texts):
    def compute_expected(lang: str, text: str) -> tuple:
        alpha_tokens = [
            word for word in text.lower().split(" ") if re.fullmatch("[a-z]+", word)
        ]
        words = [word for word in alpha_tokens if (lang, "stop", word) not in entries]
        score = sum(
            1 if (lang, "pos", word) in entries else -((lang, "neg", word) in entries)
            for word in words
        )
        tag_counts = Counter(
            token for token in text.split(" ") if token.startswith("#")
        )
        return (
            score,
            score,
            len(words),
            max(tag_counts, key=tag_counts.get, default=None),
        )

    lexicon = Lexicon(
        make_df(
            session,
            "word_lists",
            [dict(zip(("lang", "kind", "word"), row)) for row in entries],
        )
    )
    posts = make_df(
        session,
        "posts",
        [post(post_id, text, lang=lang) for post_id, (lang, text) in enumerate(texts)],
    )
    scored = with_score(with_main_hashtag(posts), lexicon).withColumnRenamed(
        "score", "direct_score"
    )
    actual = collect_sorted_rows(
        with_score_and_counts(scored, lexicon),
        "post_id",
        "direct_score",
        "score",
        "n_words",
        "hashtag",
    )
    assert [row[1:] for row in actual] == [compute_expected(*text) for text in texts]
