"""Score posts with a prebuilt sentence-level model, for comparison with the lexicon scores.

The model is a table ``(lang, word, word_role, valence)``. Each word of a sentence adds its valence,
modified by the roles of the preceding words:

- a ``booster`` doubles the valence of the next word;
- a ``contrast`` doubles the rest of the sentence, without stacking, and ends a negation;
- a ``negator`` flips the sign of everything up to the next comma or semicolon, and a second one flips it back.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.text import LENIENT_WORD_PATTERN
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.posts import deduplicate_posts
from moodring.operators.rows import with_columns_computed_once
from moodring.operators.scoring import score_deliveries_or_null
from moodring.operators.words import WordTable
from moodring.sources.tables import read_table

# Punctuation that ends a sentence or a clause. Each mark is treated as a token with the given role.
_PUNCTUATION_ROLES = {
    ".": "end",
    "!": "end",
    "?": "end",
    "\n": "end",
    ",": "pause",
    ";": "pause",
}
_SENTENCE_PATTERN = rf"{LENIENT_WORD_PATTERN}[^.!?\n]*+"

_SCORE_STATE_TYPE = (
    "STRUCT<model_score: BIGINT, n_negated: INT, sign: INT, boost: INT, stress: INT>"
)


def compare_with_word_lists(
    posts: DataFrame, lexicon: Lexicon, model: DataFrame
) -> DataFrame:
    """Score the first delivery of each post with both the model and the lexicon; null text gives zeros.

    ``n_sentences`` counts sentences with at least one word, ``n_negated`` counts negated valences, and
    ``agree`` indicates whether both scores have the same sign.
    """
    text = F.coalesce(F.when(F.col("lang").isNotNull(), F.col("text")), F.lit(""))
    tokens = F.transform(
        F.regexp_extract_all(
            text, F.lit(f"{LENIENT_WORD_PATTERN}|[{''.join(_PUNCTUATION_ROLES)}]"), 0
        ),
        F.lower,
    )
    entries = WordTable(
        model.withColumn("entry", F.struct("word_role", "valence")), "entry"
    )
    tokenized, get_entry = entries.bind(
        with_columns_computed_once(
            score_deliveries_or_null(posts, lexicon), tokens=tokens
        ),
        F.col("tokens"),
    )
    punctuation_roles = F.create_map(
        *(F.lit(value) for entry in _PUNCTUATION_ROLES.items() for value in entry)
    )

    def look_up_token(token: Column) -> Column:
        punctuation_entry = F.struct(
            punctuation_roles[token].alias("word_role"), F.lit(0).alias("valence")
        )
        return F.when(token.isin(*_PUNCTUATION_ROLES), punctuation_entry).otherwise(
            get_entry(token)
        )

    initial_state = F.struct(*map(F.lit, (0, 0, 1, 1, 1))).cast(_SCORE_STATE_TYPE)
    scored = with_columns_computed_once(
        tokenized,
        reading=F.aggregate(
            F.transform("tokens", look_up_token), initial_state, _update_score_state
        ),
    )
    n_sentences = F.regexp_count(text, F.lit(_SENTENCE_PATTERN)).alias("n_sentences")
    output_cols = [
        "lang",
        n_sentences,
        "reading.n_negated",
        "reading.model_score",
        F.col("score").alias("list_score"),
    ]
    deduplicated = deduplicate_posts(
        scored.select("post_id", "received_at", *output_cols)
    ).filter(F.col("list_score").isNotNull())
    return deduplicated.drop("received_at").withColumn(
        "agree", F.signum("model_score") == F.signum("list_score")
    )


def _update_score_state(state: Column, entry: Column) -> Column:
    """Add a token's valence using the current multipliers, then update them from its role for the next token."""
    role = entry.word_role
    valence = F.zeroifnull(entry.valence).cast("long")
    sign = (
        F.when(role == "negator", -state.sign)
        .when(role.isin("end", "pause", "contrast"), 1)
        .otherwise(state.sign)
    )
    return F.struct(
        (state.model_score + valence * state.sign * state.boost * state.stress).alias(
            "model_score"
        ),
        (state.n_negated + ((state.sign < 0) & (valence != 0)).cast("int")).alias(
            "n_negated"
        ),
        sign.alias("sign"),
        F.when(role == "booster", 2)
        .when(role == "pause", state.boost)
        .otherwise(1)
        .alias("boost"),
        F.when(role == "contrast", 2)
        .when(role == "end", 1)
        .otherwise(state.stress)
        .alias("stress"),
    )


def sentence_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's sentence model score alongside its lexicon score."""
    posts, lexicon = read_posts_and_lexicon(spark, data_dir)
    return compare_with_word_lists(
        posts, lexicon, read_table(spark, data_dir, "sentence_model")
    )
