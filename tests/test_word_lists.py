from moodring.operators.lexicon import Lexicon
from moodring.plans.word_lists import (
    ScoreStore,
    WordListStore,
    find_missing_lists,
    publish_lexicon,
)
from moodring.sinks.versions import VersionedOutput
from moodring.sources.word_lists import read_word_lists
from tests.building import (
    WORD_LISTS,
    at,
    make_df,
    post,
    collect_sorted_rows,
    make_word_list_rows,
)


def make_edit(edit_id: int, second: int, edit_op: str, word: str) -> dict:
    return {
        "edit_id": edit_id,
        "edited_at": at(second),
        "lang": "it",
        "kind": "pos",
        "word": word,
        "edit_op": edit_op,
    }


def test_word_list_files_load_verbatim_and_replace_lexicon_table(
    spark, tmp_path, lexicon, caplog
):
    input_dir = tmp_path / "my lists+"
    input_dir.mkdir()
    (input_dir / "pos-words-en.dat").write_bytes(
        "good\r\nlike\r\n\r\ngood\r\ncafé ".encode()
    )
    (input_dir / "stop-words-en.dat").write_text("like\n")
    (input_dir / "neg-words-pt-BR.dat").write_text("ruim\n")
    (input_dir / "slang-words-en.dat").write_text("meh\n")
    (input_dir / "notes.txt").write_text("ignored\n")
    output_path = str(tmp_path / "lexicon")
    publish_lexicon(lexicon, output_path)
    publish_lexicon(Lexicon(read_word_lists(spark, str(input_dir))), output_path)

    lexicon_df = spark.read.parquet(VersionedOutput(spark, output_path).current())
    assert collect_sorted_rows(
        lexicon_df, "lang", "word", "matchable", "polarity", "weight"
    ) == [
        ("en", "", False, 1, 0),
        ("en", "café ", False, 1, 0),
        ("en", "good", True, 1, 1),
        ("en", "like", True, 1, 0),
        ("pt-BR", "ruim", True, -1, -1),
    ]
    assert find_missing_lists(lexicon_df, ["en"]) == [
        ("en", "neg"),
        ("pt-BR", "stop"),
        ("pt-BR", "pos"),
    ]
    assert "'br' has no stop list" in caplog.text


def test_apply_edits_handles_out_of_order_and_duplicate_edits(spark, tmp_path):
    store = WordListStore(spark, str(tmp_path))
    store.add_lists(make_df(spark, "word_lists", WORD_LISTS))
    newer_edits = [
        make_edit(1, 9, "remove", "nuovo"),
        make_edit(2, 9, "remove", "bad"),
        make_edit(3, 9, "add", "buono"),
    ]
    for edits in (newer_edits, [make_edit(4, 0, "add", "nuovo")], newer_edits):
        store.apply_edits(make_df(spark, "word_list_edits", edits))
    italian_positive_df = store.entries().filter("lang = 'it' AND kind = 'pos'")
    assert collect_sorted_rows(
        italian_positive_df, "word", "is_new", "last_edit_id"
    ) == [("bello", False, None), ("buono", True, 3)]
    assert collect_sorted_rows(
        read_word_lists(spark, store.publish_files())
    ) == collect_sorted_rows(store.entries(), "lang", "kind", "word")


def test_rescoring_updates_only_changed_scores(spark, tmp_path, lexicon):
    posts_df = make_df(
        spark, "posts", [post(1, "good"), post(2, "good bad"), post(3, "bad")]
    )
    updated_lexicon = Lexicon(
        make_df(
            spark, "word_lists", make_word_list_rows({("en", "pos"): ["good", "bad"]})
        )
    )
    store = ScoreStore(spark, str(tmp_path))
    store.add_posts(posts_df, lexicon)
    store.add_posts(posts_df, updated_lexicon)
    assert collect_sorted_rows(
        store.rescore(posts_df, updated_lexicon), "post_id", "old_score", "new_score"
    ) == [(2, 0, 2), (3, -1, 1)]
    assert store.rescore(posts_df, updated_lexicon).isEmpty()
    assert collect_sorted_rows(store.read(), "post_id", "score", "revision") == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 1, 1),
    ]


def test_stored_score_uses_earliest_delivery_regardless_of_load_order(
    spark, tmp_path, lexicon
):
    store = ScoreStore(spark, str(tmp_path))
    store.add_posts(
        make_df(spark, "posts", [post(n, "good", 5) for n in (1, 2, 3)]), lexicon
    )
    store.add_posts(
        make_df(
            spark, "posts", [post(1, "bad", 4), post(2, "bad", 6), post(3, lang="ja")]
        ),
        lexicon,
    )
    assert collect_sorted_rows(store.read(), "post_id", "score") == [(1, -1), (2, 1)]
