"""Corpus fixtures for testing the built-in reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.corpus import SCHEMAS
from tests.datasets import create_arrow_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_document_rows


@pytest.fixture
def corpus_folder(tmp_path):
    """Provide a factory that writes corpus tables (empty if omitted) and returns the directory."""

    def write_corpus(documents=(), **other_tables):
        tables = {"documents": to_document_rows(documents), **other_tables}
        for name, schema in SCHEMAS.items():
            pq.write_table(
                create_arrow_table(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_corpus


@pytest.fixture(scope="session")
def sample_rows(small_source):
    """Return the sample documents and edge-case rows as (doc_id, text, source) tuples."""
    table = pq.read_table(Path(small_source, "documents.parquet"))
    return [
        (row["doc_id"], row["text"], row["source"]) for row in table.to_pylist()
    ] + EDGE_CASE_ROWS
