"""Fit one MLlib model per language."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from moodring.sinks.versions import read_paths


def fit_per_language(
    spark: SparkSession,
    languages: Iterable[str],
    fit: Callable[[str], DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fit(lang)`` concurrently for all languages and union the results, which must match ``schema``.

    An iterative fit leaves the cluster idle between iterations; concurrent fits use that capacity.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), lang)
            for lang in sorted(languages)
        ]
        return reduce(
            DataFrame.unionByName,
            (future.result() for future in futures),
            read_paths(spark, schema, []),
        )
