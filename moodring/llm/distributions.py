"""Exact hypergeometric sampling and the binomial CDF as column expressions.

Both evaluate the probability mass function in log space, using the ratio of consecutive terms. The support
is truncated to within 5 * sqrt(n) of the mean; by Hoeffding's inequality the remaining mass is below 1e-21,
which is negligible at double precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodring.functions.arrays import bind

_UNIFORM_BITS = 52


def _truncated_support(
    mean: Column, trials: Column, lowest: Column, highest: Column
) -> Column:
    radius = 5 * F.sqrt(trials)
    return F.sequence(
        F.greatest(lowest, F.floor(mean - radius)),
        F.least(highest, F.ceil(mean + radius)),
    )


def _gumbel_noise(*seed: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*seed), 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS
    return -F.log(-F.log(uniform))


def sample_hypergeometric(
    marked: Column, others: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``marked`` items among ``draws`` items drawn without replacement.

    Uses the Gumbel-max trick, which samples exactly from unnormalised log weights in a single pass.
    The result is deterministic for the same arguments.
    """

    def sample(params: Column) -> Column:
        def accumulate(acc: Column, k: Column) -> Column:
            candidate = F.struct(
                (acc.log_weight + _gumbel_noise(params.seed, k)).alias("bid"),
                k.alias("value"),
            )
            ratio = (
                (params.marked - k)
                / (k + 1)
                * (params.draws - k)
                / (params.others - params.draws + k + 1)
            )
            return F.struct(
                (acc.log_weight + F.log(ratio)).alias("log_weight"),
                F.greatest(acc.best, candidate).alias("best"),
            )

        support = _truncated_support(
            mean=params.marked
            / F.greatest(params.marked + params.others, F.lit(1))
            * params.draws,
            trials=F.least(params.draws, params.marked, params.others),
            lowest=F.greatest(params.draws - params.others, F.lit(0)),
            highest=F.least(params.draws, params.marked),
        )
        initial_best = F.lit(None).cast("STRUCT<bid: DOUBLE, value: BIGINT>")
        return F.aggregate(
            support,
            F.struct(F.lit(0.0).alias("log_weight"), initial_best.alias("best")),
            accumulate,
        ).best.value

    arguments = F.struct(
        marked.alias("marked"),
        others.alias("others"),
        draws.alias("draws"),
        seed.alias("seed"),
    )
    return bind(arguments, sample)


def sample_multivariate_hypergeometric(
    bounds: Column, depth: int, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` items without replacement from ``2 ** depth`` categories.

    ``bounds`` holds the cumulative category sizes and the result holds the cumulative sample counts, both
    starting at 0. The draws are split recursively between the two halves of the categories.
    """

    def split_level(cum_draws: Column, width: Column) -> Column:
        def split_interval(offset: Column, i: Column) -> Column:
            low, mid, high = (bounds[(2 * i + step) * width] for step in range(3))
            left = sample_hypergeometric(
                mid - low,
                high - mid,
                cum_draws[i + 1] - offset,
                F.xxhash64(seed, width, i),
            )
            return F.when(
                i + 1 < F.size(cum_draws), F.array(offset, offset + left)
            ).otherwise(F.array(offset))

        return F.flatten(F.transform(cum_draws, split_interval))

    widths = F.lit([2**level for level in reversed(range(depth))]).cast("ARRAY<INT>")
    return F.aggregate(
        widths, F.array(F.lit(0), draws).cast("ARRAY<BIGINT>"), split_level
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return P(X <= ``successes``) over ``trials`` trials; ``probability`` must be strictly between 0 and 1."""
    odds = probability / (1 - probability)

    def log_add_exp(log_total: Column, log_term: Column) -> Column:
        return F.greatest(log_total, log_term) + F.log1p(
            F.exp(-F.abs(log_total - log_term))
        )

    def accumulate(acc: Column, k: Column) -> Column:
        log_total = log_add_exp(acc.total, acc.term)
        return F.struct(
            (acc.term + F.log((trials - k) / (k + 1) * odds)).alias("term"),
            log_total.alias("total"),
            F.when(k <= successes, log_total).otherwise(acc.tail).alias("tail"),
        )

    log_zero = F.lit(float("-inf"))
    return F.aggregate(
        _truncated_support(trials * probability, trials, F.lit(0), trials),
        F.struct(
            F.lit(0.0).alias("term"), log_zero.alias("total"), log_zero.alias("tail")
        ),
        accumulate,
        lambda acc: F.exp(acc.tail - acc.total),
    )
