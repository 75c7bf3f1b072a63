"""Five-stage pipeline that turns crawled documents into shuffled training shards.

Filtering runs before source mixing so that the source weights apply to the final training data. Each
stage is materialized as Parquet on shared storage, so losing an executor only requires recomputing part
of one stage. ``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodring.llm.corpus import read_corpus_table
from moodring.llm.decontamination import drop_contaminated
from moodring.llm.mixing import assign_cyclic_weights, plan_mix, compute_doc_sizes
from moodring.llm.queries import N_SHARDS, SOURCE_WEIGHTS, is_held_out
from moodring.llm.sharding import shuffle_into_shards, write_shards
from moodring.llm.simhash import drop_near_duplicates
from moodring.llm.toxicity import drop_toxic, sample_labelled_examples
from moodring.session import build_session
from moodring.workspace import materialize, scratch_space


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic. Keep all if there are no toxic labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, sample_labelled_examples(read_corpus_table(spark, sf_dir), labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of words."""
    doc_sizes = compute_doc_sizes(docs)
    return plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)).apply(
        docs
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows and add ``shard`` and ``slot`` columns. Upsampled copies are shuffled independently."""
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), columnar=True)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, write one Parquet directory per shard, and clean up intermediate results."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels and benchmark as *.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
