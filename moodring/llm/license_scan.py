"""Exact and fuzzy matching of license names and notices using diagonal voting.

Each word n-gram shared by a document and a template votes for the diagonal
``document position - template position``. An exact copy puts all its votes on one diagonal; each
inserted or deleted word shifts later votes to an adjacent one. Diagonals with enough votes are then
verified against the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.functions.arrays import bind
from moodring.llm.corpus import doc_address, with_passages
from moodring.llm.joins import materialize_and_join
from moodring.llm.words import ngram_hashes, plain_words
from moodring.operators.joins import lookup_join
from moodring.workspace import Snapshot, snapshot


def find_licenses(
    docs: DataFrame, templates: DataFrame, gram_length: int = 3
) -> DataFrame:
    """Find occurrences of the ``(template, label, text, min_similarity)`` templates in the documents.

    Returns ``doc_key``, ``template``, ``label``, ``start``, ``end`` and ``similarity``. Positions are 0-based
    offsets into ``plain_words``, end exclusive. Similarity is 1 - word edit distance / template word count.
    A template with ``min_similarity`` 1 or null is reported at every exact occurrence, including
    overlapping ones. Template names must be unique.

    Documents without a match, including null and empty texts, produce no rows. Duplicate documents are
    reported once, and a template without words matches nothing.
    """
    tokenized = _tokenize_templates(templates, gram_length)
    candidates = _find_candidate_spans(_count_diagonal_votes(docs, tokenized))
    passages = materialize_and_join(
        with_passages(candidates, docs), tokenized, "template"
    )
    tokens = F.array_compact("passage")
    start = F.greatest("start", F.lit(0))
    scored = passages.withColumns(
        {
            "start": start,
            "end": start + F.size(tokens),
            "edits": _word_edit_distance(tokens),
        }
    )
    similarity = (1 - F.col("edits") / F.size("words")).alias("similarity")
    verified = scored.filter(F.col("edits") <= F.col("max_edits"))
    return verified.select(
        "doc_key", "template", "label", "start", "end", similarity
    ).distinct()


def _tokenize_templates(templates: DataFrame, gram_length: int) -> Snapshot:
    """Tokenize templates into ``words``. A template shorter than ``gram_length`` is a single n-gram."""
    tokenized = templates.select(
        "template", "label", "min_similarity", plain_words("text").alias("words")
    )
    length = F.size("words")
    max_edit_ratio = 1 - F.coalesce("min_similarity", F.lit(1.0))
    prepared = tokenized.filter(length > 0).select(
        "template",
        "label",
        "words",
        F.least(length, F.lit(gram_length)).alias("gram_length"),
        F.floor(F.round(length * max_edit_ratio, 6)).cast("int").alias("max_edits"),
    )
    return snapshot(prepared, gram_lengths=F.collect_set("gram_length"))


def _ngram_hashes_by_length(words: Column, lengths: list[int]) -> Column:
    """Map each n in ``lengths`` to the hashes of all n-grams of ``words``."""
    hashes = bind(
        words,
        lambda tokens: F.array(*(ngram_hashes(tokens, length) for length in lengths)),
    )
    return F.map_from_arrays(F.lit(lengths), hashes)


def _count_diagonal_votes(docs: DataFrame, templates: Snapshot) -> DataFrame:
    """Join document n-grams to their template offsets and count the votes per diagonal."""
    lengths = sorted(templates.totals["gram_lengths"]) or [1]
    metadata = F.struct(
        "template", F.size("words").alias("length"), "gram_length", "max_edits"
    ).alias("shape")
    template_ngrams = _ngram_hashes_by_length(F.col("words"), lengths)[
        F.col("gram_length")
    ]
    postings = templates.rows.select(
        metadata, F.posexplode(template_ngrams).alias("offset", "gram")
    )
    ngram_index = snapshot(
        postings.groupBy("gram").agg(
            F.collect_list(F.struct("shape.*", "offset")).alias("places")
        )
    )

    texts = docs.select(doc_address(), "text")
    by_length = texts.select(
        "address",
        F.explode(
            F.map_values(_ngram_hashes_by_length(plain_words("text"), lengths))
        ).alias("grams"),
    )
    doc_ngrams = by_length.select(
        "address", F.posexplode("grams").alias("position", "gram")
    )
    votes = lookup_join(doc_ngrams, ngram_index, ["gram"], "inner").select(
        "address", "position", F.inline("places")
    )
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    return votes.groupBy(
        "address", "template", "length", "gram_length", "max_edits", diagonal
    ).agg(
        F.count("*").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )


def _find_candidate_spans(diagonals: DataFrame) -> DataFrame:
    """Merge the diagonals within ``max_edits`` of each local vote maximum into a candidate span.

    The span starts on the diagonal of its earliest vote and ends on that of its latest. Each edit changes
    at most ``gram_length`` n-grams, which gives a lower bound on the votes a match must have.
    """
    scaled_diagonal = F.col("diagonal") / (F.col("max_edits") + 0.5)
    window = (
        Window.partitionBy("address", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )

    def argmax_diagonal(*order_by: Column) -> Column:
        return F.max(F.struct(*order_by, "votes", "diagonal")).over(window).diagonal

    merged = diagonals.withColumns(
        {
            "support": F.sum("votes").over(window),
            "peak": argmax_diagonal(),
            "start": argmax_diagonal(-F.col("first")),
            "end": argmax_diagonal(F.col("last")) + F.col("length"),
        }
    )
    min_votes = F.col("length") + 1 - F.col("gram_length") * (F.col("max_edits") + 1)
    peaks = merged.filter(
        (F.col("diagonal") == F.col("peak")) & (F.col("support") >= min_votes)
    )
    return peaks.select("address", "template", "start", "end")


def _word_edit_distance(passage: Column) -> Column:
    """Return the Levenshtein distance to the template's ``words``, encoding each word as one character."""

    def encode_words(words: Column | str) -> Column:
        # Start at U+10000 to avoid surrogates; words not in the template all map to U+10000 itself.
        codes = F.transform(
            words,
            lambda word: F.lpad(
                F.hex(0x10000 + F.array_position("words", word)), 8, "0"
            ),
        )
        return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")

    return F.when(passage == F.col("words"), 0).otherwise(
        F.levenshtein(encode_words(passage), encode_words("words"))
    )
