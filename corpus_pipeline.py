"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the columns of `docs`, including arbitrary extra columns. Every
stage processes text without truncation, accepts nulls in any column, and returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality_model,
    secret_scan,
)
from tallyhouse.llm.corpus import read_optional_table, read_table
from tallyhouse.llm.reports import plan_default_mix
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import Scratch, materialize, whole_job


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and abusive documents using a classifier trained on `docs`.

    Documents with null text or no words are also dropped. Duplicate rows get the same prediction,
    and documents on the decision boundary are kept.
    """
    aspects = quality_model.build_default_aspects(
        docs, read_optional_table(spark, sf_dir, "labels")
    )
    return quality_model.drop_rejected(docs, quality_model.train_scorers(docs, aspects))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster.

    Null IDs sort last and ties are broken by hash. Null and empty texts are treated as duplicates
    of one another, as are identical rows.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.cluster_near_duplicates(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the benchmark in `sf_dir`.

    Null and empty texts are kept. Rows are matched on text, even if their ID is null or duplicated.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` from the redacted text.

    All rows are preserved, including duplicates, and null text remains null.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights; `copy` indexes each repetition.

    A null source is treated as its own source, documents with no words are dropped, and duplicate
    rows get the same number of copies.
    """
    return mixing.apply_mix(docs, plan_default_mix(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_credentials),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Build and write the training mix for a corpus folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with whole_job(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
