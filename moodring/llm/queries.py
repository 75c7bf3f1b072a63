"""Reports that run each operator on a directory of tables and return one row of metrics per document.

Use these to audit a corpus or compare runs. For the full texts, spans and files, use the operator
modules directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.llm.arrays import total_length
from moodring.llm.corpus import doc_key, read_corpus_table
from moodring.llm.decontamination import find_contamination
from moodring.llm.license_scan import find_licenses
from moodring.llm.license_templates import COMMON_NAMES, default_templates
from moodring.llm.mixing import assign_cyclic_weights, plan_mix, compute_doc_sizes
from moodring.llm.quality import apply_cutoffs, calibrate_cutoffs
from moodring.llm.quality_signals import compute_text_signals
from moodring.llm.secret_scan import GENERIC_RULES, BlobLedger, scan_secrets
from moodring.llm.sharding import shuffle_into_shards
from moodring.llm.simhash import find_near_duplicate_groups
from moodring.llm.substring_dedup import remove_repeated_passages
from moodring.llm.token_counts import UnigramModel, with_token_counts
from moodring.llm.toxicity import (
    REJECT_THRESHOLD,
    sample_labelled_examples,
    score_toxicity,
)
from moodring.llm.words import or_empty, plain_words
from moodring.workspace import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8
NEAR_MATCH_SLOP = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by ``SOURCE_WEIGHTS`` and report the words ``taken`` from each document, including repeats."""
    sizes = compute_doc_sizes(read_corpus_table(spark, data_dir))
    mixed = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).with_copies(
        sizes
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into shards of equal row counts and report each text's position, size and checksum.

    The size includes one byte for a separator. A null text has the same checksum as an empty one. The
    shuffle gives no placement guarantee when a shard is added, so ``grown_shard`` is null.
    """
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), N_SHARDS
    )
    return sharded.select(
        "doc_id",
        (_n_bytes() + 1).alias("size"),
        F.crc32(or_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all texts with a new ledger, count and hash the generic rules' findings, and list all findings."""
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir),
        BlobLedger(spark, new_scratch_path(spark, "ledger")),
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return _comma_separated(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            )
        )

    return scanned.select(
        "doc_id",
        *(
            _size_or_zero(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus; return each text with its removed span and byte counts."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    removed = F.col("removed")
    return deduplicated.select(
        "doc_id",
        "text",
        _size_or_zero(removed).alias("n_removed_spans"),
        total_length(removed).alias("removed_bytes"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the quality rules per language from the labels and apply them to every document."""
    signals = compute_text_signals(read_corpus_table(spark, data_dir))
    results = apply_cutoffs(
        signals,
        calibrate_cutoffs(signals, read_corpus_table(spark, data_dir, "labels")),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        _comma_separated(F.col("broken_rules")).alias("broken_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched items."""
    docs = read_corpus_table(spark, data_dir)
    matches = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), slop=NEAR_MATCH_SLOP
    )
    n_matched_words = F.zeroifnull(total_length(F.col("hits")))
    return _join_word_counts(docs, matches).select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        _size_or_zero(F.col("items")).alias("n_items"),
        F.sha2(
            _comma_separated(F.sort_array(F.col("items").cast("ARRAY<STRING>"))), 256
        ).alias("items_sha256"),
        (n_matched_words > 0).alias("contaminated"),
        _size_or_zero(F.col("near_items")).alias("n_near_items"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size in bytes and its token count under the default vocabulary."""
    token_counts = with_token_counts(
        read_corpus_table(spark, data_dir), UnigramModel.from_sentencepiece()
    )
    return token_counts.select("doc_id", _n_bytes().alias("n_bytes"), "n_tokens")


def is_held_out() -> Column:
    """Flag the deterministic 25% of ids whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding held-out labels, and list its nearest labelled examples."""
    docs = read_corpus_table(spark, data_dir)
    examples = sample_labelled_examples(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(docs, examples).select(
        "doc_key.doc_id", "score", F.to_json("evidence").alias("evidence")
    )
    predicted = (F.col("score") >= REJECT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
        "doc_key.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes; ``score`` is its best match's similarity.

    The ``base`` columns and the word positions cover only the ``COMMON_NAMES``.
    """
    docs = read_corpus_table(spark, data_dir)
    is_common = F.col("template").isin(*COMMON_NAMES)
    by_document = find_licenses(docs, default_templates(spark)).groupBy("doc_key")
    matches = by_document.agg(
        F.count_if(is_common).alias("n_base"),
        F.min(F.when(is_common, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(is_common, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(is_common, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("similarity").alias("score"),
    )
    return _join_word_counts(docs, matches).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_base").alias("n_base"),
        "first_word",
        "last_word",
        *(
            _comma_separated(F.sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        F.zeroifnull("score").alias("score"),
    )


def _join_word_counts(docs: DataFrame, matches: DataFrame) -> DataFrame:
    word_counts = docs.select(
        "doc_id", doc_key(), _size_or_zero(plain_words("text")).alias("n_words")
    )
    return word_counts.join(matches, "doc_key", "left")


def _n_bytes() -> Column:
    return F.octet_length(or_empty("text")).cast("long")


def _size_or_zero(values: Column) -> Column:
    return F.coalesce(F.array_size(values), F.lit(0)).cast("long")


def _comma_separated(values: Column) -> Column:
    return F.concat_ws(",", values)
