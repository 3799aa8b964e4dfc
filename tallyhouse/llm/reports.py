"""Predefined reports that each run one operator on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    archive,
    decontamination,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    passages,
    quality_model,
    quality_rules,
    secret_scan,
    warc,
)
from tallyhouse.llm.corpus import read_optional_table, read_table
from tallyhouse.llm.license_templates import KEY_PHRASES
from tallyhouse.sources.scratch import new_scratch_path

# The pages table has no crawl timestamp.
UNKNOWN_CRAWL_TIME = "1970-01-01T00:00:00Z"


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages against earlier documents and return the text and removed spans."""
    return passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of its key phrase (`base`) matches.

    `score` is the highest coverage of any template, or 0 if none matched.
    """
    findings = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return findings.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    documents = read_table(spark, sf_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.contamination_report(documents, leaks)


def weak_label_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify each document with a weakly supervised model trained on the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    labels = read_optional_table(spark, sf_dir, "labels")
    aspects = quality_model.build_default_aspects(documents, labels)
    return quality_model.score_documents(
        documents, quality_model.train_scorers(documents, aspects)
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for core rules."""
    findings = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["rule"] < len(secret_scan.CORE_RULES)
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(
            count_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in secret_scan.CORE_RULES
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    clusters = near_duplicates.cluster_near_duplicates(
        read_table(spark, sf_dir, "documents")
    )
    return clusters.select("key.doc_id", "class_id", "class_size", "kept")


def plan_default_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with weights 5, 2, 1 and at most two epochs."""
    weighting = mixing.repeating_weights([5, 2, 1])
    return mixing.plan_mix(documents, weighting, budget=1.5, max_epochs=2)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, and its source's target."""
    return plan_default_mix(read_table(spark, sf_dir, "documents")).selectExpr(
        "unit.key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "unit.source",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    path = new_scratch_path(spark, "archive")
    pages = read_table(spark, sf_dir, "pages")
    archive.write_archive(warc.build_response_records(pages, UNKNOWN_CRAWL_TIME), path)
    records = archive.read_archive(spark, path).withColumn("sha1", F.sha1("payload"))
    return records.select(
        warc.get_header_field("warc_header", "WARC-Page-ID")
        .try_cast("long")
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_as_base32(F.col("sha1")).alias("payload_digest"),
        F.expr("IF(revisits IS NULL, 'response', 'revisit')").alias("record_type"),
        warc.get_header_field("revisits", "WARC-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on an 80% split.

    `base_score` is the log10 probability under exact unigram counts. Documents with a null id are
    never held out.
    """
    documents = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = language_model.train_language_model(documents.where(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, with flags for failing a core rule and passing all."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_quality_rules(
        read_table(spark, sf_dir, "documents"), report=report
    )
    core_failures = [
        rule.on({name: F.col(name) for name in report})
        for rule in quality_rules.CORE_RULES
    ]
    return results.select(
        "doc_id", *report, F.greatest(*core_failures).alias("base_failed"), "kept"
    )
