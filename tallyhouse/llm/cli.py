"""Scan, score and archive a text corpus. Every command writes to a folder that must be new."""

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from tallyhouse.llm import archive, reports, warc
from tallyhouse.llm.corpus import read_table
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import whole_job

REPORTS = {
    "trim-passages": reports.repeated_passage_removal,
    "find-licenses": reports.license_findings,
    "find-leaks": reports.benchmark_contamination,
    "classify-quality": reports.weak_label_quality,
    "find-secrets": reports.secret_findings,
    "group-duplicates": reports.near_duplicate_groups,
    "plan-mix": reports.source_mixture,
    "score-language": reports.language_model_scores,
    "apply-rules": reports.rule_verdicts,
}


def write_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the report for the selected command and write it as Parquet."""
    REPORTS[options.command](spark, options.source).write.parquet(options.output)


def archive_pages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the corpus's pages as an archive that holds each payload once."""
    pages_df = read_table(spark, options.source, "pages")
    archive.write_archive(
        warc.build_response_records(pages_df, options.crawled_at), options.output
    )


def archive_crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the records of WARC files as an archive that holds each payload once."""
    archive.write_archive(warc.read_warc(spark, options.source), options.output)


def restore_crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every record of an archive to WARC files, byte for byte but in any order."""
    warc.write_warc(archive.read_archive(spark, options.source), options.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `job`, to be called as `job(spark, options)`."""
    parser = argparse.ArgumentParser("python -m tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, source_help: str
    ) -> argparse.ArgumentParser:
        summary = REPORTS.get(name, job).__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
        return subparser

    for name in REPORTS:
        add_command(name, write_report, "corpus folder")
    pages_parser = add_command(
        "archive-pages", archive_pages, "corpus folder with pages.parquet"
    )
    pages_parser.add_argument(
        "--crawled-at", required=True, help="such as 2024-01-01T00:00:00Z"
    )
    add_command("archive-crawl", archive_crawl, "WARC files, as a folder or a pattern")
    add_command("restore-crawl", restore_crawl, "archive folder")
    return parser


def main() -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args()
    spark = build_session(options.command)
    with whole_job(spark):
        options.job(spark, options)
