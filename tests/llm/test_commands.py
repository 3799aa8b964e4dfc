"""End-to-end tests for the corpus CLI, from argument parsing to output files."""

import pytest

from tallyhouse.llm import cli, warc
from tallyhouse.llm.corpus import read_table
from tests.llm.corpora import to_multiset

CRAWLED_AT = "2024-01-01T00:00:00Z"


def run(spark, *arguments):
    options = cli.build_parser().parse_args(map(str, arguments))
    options.job(spark, options)


def test_writes_report_and_does_not_overwrite_existing_output(
    spark, corpus_folder, tmp_path
):
    corpus_dir = corpus_folder([(1, "All rights reserved."), (2, None)])
    output_dir = tmp_path / "report"
    run(spark, "find-licenses", corpus_dir, output_dir)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(spark, "find-licenses", corpus_dir, output_dir)
    assert to_multiset(
        spark.read.parquet(str(output_dir)), "doc_id", "n_base"
    ) == to_multiset([(1, 1), (2, 0)])


def test_pages_are_unchanged_after_two_archive_round_trips(
    spark, corpus_folder, tmp_path
):
    corpus_dir = corpus_folder(
        pages=[(1, "http://a.example/", "é"), (2, None, "é"), (3, "", None)]
    )
    run(
        spark,
        "archive-pages",
        corpus_dir,
        tmp_path / "first",
        "--crawled-at",
        CRAWLED_AT,
    )
    run(spark, "restore-crawl", tmp_path / "first", tmp_path / "crawl")
    run(spark, "archive-crawl", tmp_path / "crawl", tmp_path / "second")
    run(spark, "restore-crawl", tmp_path / "second", tmp_path / "restored")
    expected = warc.build_response_records(
        read_table(spark, corpus_dir, "pages"), CRAWLED_AT
    )
    restored = warc.read_warc(spark, str(tmp_path / "restored"))
    assert to_multiset(restored, *warc.RECORD_COLUMNS) == to_multiset(
        expected, *warc.RECORD_COLUMNS
    )
