"""Topic discovery for posts, with or without hashtags.

Posts are too short for a mixture model such as LDA, whose topics all end up dominated by the same common
words. Topics are instead detected as communities in a word co-occurrence graph, which requires
neither a topic count nor a vocabulary limit. Words whose edges are too weak to make them core words
are then assigned to the topic they co-occur with most significantly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.hashtags import has_hashtag
from moodring.operators.graphs import propagate_labels
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import top_k_per_group
from moodring.operators.posts import deduplicate_posts, is_original, lexicon_language
from moodring.operators.scoring import sentiment_counts, with_score_and_unlisted_words
from moodring.workspace import Snapshot, materialize, snapshot

# Two words co-occur if they are at most this many non-lexicon words apart.
COOCCURRENCE_WINDOW = 4

# An edge requires this minimum co-occurrence count, lift (observed / expected) and
# log-likelihood ratio (a p-value of about 0.0005).
MIN_COOCCURRENCES = 3
MIN_LIFT = 4
MIN_EVIDENCE = 6


def describe_topics(
    posts: DataFrame, lexicon: Lexicon, min_words: int = 3, n_top_words: int = 10
) -> DataFrame:
    """Report each language's topics with their top words and the sentiment of their posts.

    Lexicon words are excluded so that topics reflect content rather than sentiment. A ``topic`` is named after
    its strongest word. Each post is assigned to the topic its words support most, with core words taking
    precedence over attached ones; ``n_core_posts`` counts posts with a core word. Posts without any
    topic word are grouped under a null ``topic``.
    """
    with_lexicon_lang = posts.withColumn("lang", lexicon_language(lexicon.languages))
    tokenized = with_score_and_unlisted_words(with_lexicon_lang, lexicon).withColumns(
        {
            "words": F.array_distinct("words"),
            "is_untagged": ~has_hashtag("text").eqNullSafe(True),
        }
    )
    deduplicated = deduplicate_posts(tokenized).filter(F.col("score").isNotNull())
    columns = ["post_id", "repost_of_id", "lang", "words", "score", "is_untagged"]
    documents = materialize(deduplicated.select(*columns), columnar=True)
    # Deduplicate so that a frequently copied text cannot create edges on its own.
    texts = documents.filter(is_original()).select("lang", "words").distinct()
    cooccurrences = _Cooccurrences(texts)
    core_words = _find_topic_words(cooccurrences.links(), min_words)
    attached_words = cooccurrences.attach_to(core_words).withColumn(
        "is_core", F.lit(False)
    )
    topic_words = snapshot(
        core_words.rows.withColumn("is_core", F.lit(True)).unionByName(attached_words)
    )

    ranked = top_k_per_group(
        core_words.rows, ["subject"], [F.desc("strength"), "word"], n_top_words
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("rank", "word"))).word
    top_words = ranked.groupBy("subject").agg(words_by_rank.alias("leading_words"))
    metrics = _sentiment_by_topic(documents, topic_words)
    return metrics.join(top_words, "subject", "left").select(
        "lang",
        F.get("leading_words", 0).alias("topic"),
        "leading_words",
        *metrics.columns[2:],
    )


class _Cooccurrences:
    """Observed and expected co-occurrence counts for the word pairs of each language."""

    def __init__(self, texts: DataFrame):
        tokens = texts.select(
            "lang", "words", F.posexplode("words").alias("position", "word")
        )
        pairs = tokens.withColumn(
            "other",
            F.explode(F.slice("words", F.col("position") + 2, COOCCURRENCE_WINDOW)),
        )
        by_pair = pairs.groupBy(
            "lang",
            F.least("word", "other").alias("a"),
            F.greatest("word", "other").alias("b"),
        )
        self._pairs = materialize(by_pair.agg(F.count("*").alias("n")), columnar=True)
        self._both_ways = self._pairs.select(
            "lang", F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"), "n"
        )
        self._by_word = snapshot(
            self._both_ways.groupBy("lang", "a").agg(F.sum("n").alias("n_a"))
        )
        self._by_language = snapshot(
            self._by_word.rows.groupBy("lang").agg(F.sum("n_a").alias("n_all"))
        )

    def links(self) -> DataFrame:
        """Return ``(lang, a, b, weight)`` edges between words that co-occur far more often than by chance."""
        frequent_pairs = self._pairs.filter(F.col("n") >= MIN_COOCCURRENCES)
        counts = lookup_join(
            frequent_pairs, self._by_word.renamed("lang", "b", "n_b"), ["lang", "b"]
        )
        return self._weighed(counts, MIN_LIFT).filter(F.col("weight") >= MIN_EVIDENCE)

    def attach_to(self, core_words: Snapshot) -> DataFrame:
        """Assign non-core words to the topic (``subject``) they co-occur with most significantly, with a ``strength``."""
        core = core_words.renamed("lang", "b", "subject", "strength")
        by_topic = lookup_join(self._both_ways, core, ["lang", "b"], "inner").groupBy(
            "lang", "a", "subject"
        )
        topic_counts = materialize(by_topic.agg(F.sum("n").alias("n")), columnar=True)
        counts = lookup_join(
            topic_counts,
            snapshot(topic_counts.groupBy("subject").agg(F.sum("n").alias("n_b"))),
            ["subject"],
        )
        best_topic = F.max(
            F.struct(F.ceil("weight").alias("strength"), "weight", "subject")
        ).alias("best")
        assignments = (
            self._weighed(counts, min_lift=1)
            .groupBy("lang", F.col("a").alias("word"))
            .agg(best_topic)
        )
        non_core_words = assignments.join(
            core_words.rows, ["lang", "word"], "left_anti"
        )
        return non_core_words.select("lang", "word", "best.subject", "best.strength")

    def _weighed(self, counts: DataFrame, min_lift: int) -> DataFrame:
        """Filter by ``min_lift`` and add the log-likelihood ratio ``weight`` of count ``n``, given word ``a`` and marginal ``n_b``."""
        with_totals = lookup_join(
            lookup_join(counts, self._by_language, ["lang"]),
            self._by_word,
            ["lang", "a"],
        )
        n = F.col("n")
        expected = F.col("n_a") / F.col("n_all") * F.col("n_b")
        return with_totals.filter(n >= min_lift * expected).withColumn(
            "weight", n * F.log(n / expected) - n + expected
        )


def _find_topic_words(edges: DataFrame, min_words: int) -> Snapshot:
    """Return ``(lang, word, subject, strength)`` for the communities of at least ``min_words`` words."""
    endpoints = [
        F.concat_ws(" ", "lang", endpoint).alias(endpoint) for endpoint in "ab"
    ]
    communities = propagate_labels(
        edges.select(*endpoints, F.ceil("weight").alias("weight"))
    )
    large_communities = snapshot(
        communities.groupBy("community").count().filter(F.col("count") >= min_words)
    )
    topic_nodes = lookup_join(
        communities, large_communities, ["community"], "left_semi"
    )
    lang = F.substring_index("node", " ", 1)
    word = F.substring_index("node", " ", -1)
    return snapshot(
        topic_nodes.select(lang, word, "community", "support").toDF(
            "lang", "word", "subject", "strength"
        )
    )


def _sentiment_by_topic(documents: DataFrame, topic_words: Snapshot) -> DataFrame:
    tokens = documents.select("post_id", "lang", F.explode("words").alias("word"))
    by_topic = lookup_join(tokens, topic_words, ["lang", "word"], "inner").groupBy(
        "post_id", "subject"
    )
    topic_scores = by_topic.agg(
        F.count_if("is_core").alias("n_core"), F.sum("strength").alias("strength")
    )
    assignments = topic_scores.groupBy("post_id").agg(
        F.max(F.struct("n_core", "strength", "subject")).alias("best")
    )
    return (
        documents.join(assignments, "post_id", "left")
        .groupBy("lang", "best.subject")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("best.n_core") > 0).alias("n_core_posts"),
            F.count_if("is_untagged").alias("n_untagged"),
            *sentiment_counts(),
            F.avg("score").alias("mean_score"),
        )
    )


def discover_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics discussed in each language, with their top words and sentiment."""
    return describe_topics(*read_posts_and_lexicon(spark, data_dir))
