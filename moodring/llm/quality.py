"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021). In each stratum, a third of the labelled
texts is used to fit a few candidate sets of cutoffs, from aggressive to conservative. Each set is evaluated
on the holdout with an exact binomial test, Bonferroni-corrected across all sets and strata. The passing set
with the highest utility is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.llm.distributions import binomial_cdf
from moodring.operators.joins import lookup_join
from moodring.workspace import Snapshot, materialize, snapshot

# Signal ratios are binned in steps of 1 / LEVELS, which bounds the histogram size per stratum and rule.
LEVELS = 1000
# Cost of rejecting a good document relative to accepting a bad one; one candidate set is fitted per cost.
FALSE_REJECTION_COSTS = (1, 8)
# Minimum cost-weighted gain, in texts, for a rule to be proposed, so a single outlier cannot set a cutoff.
MIN_GAIN = 3
_FOLDS = 3


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs from ``compute_text_signals`` output and ``(doc_id, quality)`` labels (1 good, 0 bad).

    With probability ``confidence``, jointly across all strata, the cutoffs reject at most a fraction
    ``max_false_rejection`` of the good texts that pass the base rules. Returns ``stratum``, ``cutoffs``
    (the maximum ratio each rule allows) and the holdout statistics ``n_good``, ``good_rejected``,
    ``bad_rejected`` and ``p_value``. Strata with too few labels for this guarantee are omitted.

    Null labels are ignored. Duplicate texts count as one example, which is good if any copy is labelled good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    examples = _labelled_texts(signals, labels)
    is_train = F.pmod("text_hash", F.lit(_FOLDS)) == 0
    proposals = _propose_cutoffs(examples.filter(is_train))

    holdout = lookup_join(
        examples.filter(~is_train), proposals, ["stratum"], "inner"
    ).select("*", F.inline("proposals"))
    holdout = holdout.withColumn("rejected", F.size(_violated_rules()) > 0)
    is_good = F.col("good")
    is_rejected = F.col("rejected")
    metrics = holdout.groupBy("stratum", "cost").agg(
        F.first("cutoffs").alias("cutoffs"),
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good & is_rejected).alias("bad_rejected"),
    )
    tested = metrics.withColumn(
        "p_value",
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_false_rejection),
    )
    significant = tested.filter(
        F.col("p_value") <= (1 - confidence) / (proposals.totals["n_tests"] or 1)
    )
    result = F.struct("cutoffs", "n_good", "good_rejected", "bad_rejected", "p_value")
    utility = F.struct(F.col("bad_rejected") - F.col("good_rejected"), "cost")
    return (
        significant.groupBy("stratum")
        .agg(F.max_by(result, utility).alias("best"))
        .select("stratum", "best.*")
    )


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``broken_rules`` and ``kept`` (passes all base rules and cutoffs) to ``compute_text_signals`` output.

    Only the base rules apply in a stratum without cutoffs. A ratio equal to its cutoff passes.
    """
    joined = lookup_join(
        signals, snapshot(cutoffs.select("stratum", "cutoffs")), ["stratum"]
    )
    evaluated = joined.select(*signals.columns, _violated_rules().alias("broken_rules"))
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def _violated_rules() -> Column:
    return F.map_keys(
        F.map_filter(
            "shares", lambda rule, ratio: ratio > F.try_element_at("cutoffs", rule)
        )
    )


def _labelled_texts(signals: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("good"))
        .dropna()
    )
    labelled = signals.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    by_text = labelled.groupBy("stratum", "doc_key.text_hash")
    return materialize(
        by_text.agg(F.max("good").alias("good"), F.first("shares").alias("shares")),
        columnar=True,
    )


def _propose_cutoffs(examples: DataFrame) -> Snapshot:
    """Build ``proposals`` per stratum: for each cost, the cutoff that maximizes each rule's gain.

    Each cutoff is the midpoint between two observed ratios.
    """
    ratios = examples.select(
        "stratum", "good", F.explode("shares").alias("rule", "share")
    )
    histogram = ratios.groupBy(
        "stratum", "rule", F.ceil(F.col("share") * LEVELS).alias("level")
    ).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    desc_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    candidates = histogram.select(
        "stratum",
        "rule",
        (
            F.floor((F.col("level") + F.lead("level").over(desc_window)) / 2) / LEVELS
        ).alias("cutoff"),
        F.sum("good").over(desc_window).alias("good"),
        F.sum("bad").over(desc_window).alias("bad"),
    )
    gain = F.col("bad") - F.col("cost") * F.col("good")
    with_costs = candidates.dropna(subset="cutoff").withColumn(
        "cost", F.explode(F.lit(list(FALSE_REJECTION_COSTS)))
    )
    best_cutoff = F.max(F.struct(gain, "cutoff")).cutoff.alias("cutoff")
    by_rule = (
        with_costs.filter(gain >= MIN_GAIN)
        .groupBy("stratum", "cost", "rule")
        .agg(best_cutoff)
    )
    cutoffs = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("rule", "cutoff")))
    )
    by_cost = by_rule.groupBy("stratum", "cost").agg(cutoffs.alias("cutoffs"))
    by_stratum = by_cost.groupBy("stratum").agg(
        F.collect_list(F.struct("cost", "cutoffs")).alias("proposals")
    )
    return snapshot(by_stratum, n_tests=F.sum(F.size("proposals")))
