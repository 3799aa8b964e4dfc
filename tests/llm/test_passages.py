"""Test content-defined chunking and passage deduplication."""

import textwrap
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import passages, reports
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)


def digests(*texts):
    return passages.chunk_texts(pa.array(texts, pa.string()), horizon=3).digests


def test_vectorised_gear_hashes_match_rolling_hash():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(
            ((expected[-1] << passages.GEAR_SHIFT) + int(passages.GEAR[byte])) % 2**32
        )
    assert passages.gear_hashes(data).tolist() == expected[1:]


def test_chunks_are_independent_of_adjacent_texts_and_stable_after_insertion():
    text = generate_text(1, 1000)
    batch_digests = digests(
        "ab", None, text, "", text[:3000] + " inserted words " + text[3000:]
    )
    assert batch_digests[2].tolist() == digests(text)[0].tolist()
    assert 100 < len(batch_digests[2]) < 200
    assert len(set(batch_digests[2]) - set(batch_digests[4])) <= 3


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab é漢 \n\t", max_size=120), min_size=1, max_size=5)
)
def test_chunks_cover_each_text_and_respect_utf8_boundaries(texts):
    chunks = passages.chunk_texts(pa.array(texts, pa.string()), horizon=1)
    for row_index, text in enumerate(texts):
        data, boundaries = (text or "").encode(), [0, *chunks.ends[row_index]]
        assert "".join(
            data[start:end].decode() for start, end in pairwise(boundaries)
        ) == (text or "")


def test_detects_rewrapped_passages_and_repeated_phrases(spark):
    passage = generate_text(1, 60)
    prefix = generate_text(2, 30).replace(" ", " \t")
    wrapped = textwrap.fill(passage, 30, subsequent_indent="    ").replace("\n", "\r\n")
    rows = [(0, passage), (1, f"{prefix}\n\n{wrapped}")]
    for phrase in ["ha ", "buy now ", "click here today "]:
        doc_ids = len(rows), len(rows) + 1
        rows += [
            (n, f"{generate_text(n + 10, 25)} {phrase * (51 + n)}") for n in doc_ids
        ]
    result = sorted(passages.remove_repeated_passages(documents(spark, rows)).collect())
    assert [row.text for row in result[::2]] == [text for _, text in rows[::2]]
    assert all(row.removed_words >= 35 for row in result[1::2])
    assert result[1].text.startswith(f"{prefix}\n\n")


def test_removes_duplicate_passages_only_from_later_documents(spark, at_scale):
    shared_passages = [generate_text(100 + i, 55) for i in range(10)]
    cjk_text = "".join(
        chr(0x4E00 + ord(char) * 37 % 999) for char in generate_text(5, 30)
    )
    rows = [
        (
            n,
            f"{generate_text(n, 20 + n)} {shared_passages[n % 10]} {generate_text(50 + n, 30)}",
        )
        for n in range(30)
    ]
    rows += [(30, f"甲{cjk_text}乙"), (31, f"丙丁{cjk_text}")]
    rows += [(n, rows[0][1]) for n in range(32, 50)]
    short_overlap_rows = [
        (
            n,
            f"{generate_text(n + 200, 60)} {generate_text(7, 15)} {generate_text(n + 300, 60)}",
        )
        for n in (50, 51)
    ]
    corpus = documents(spark, rows + short_overlap_rows + EDGE_CASE_ROWS)
    result = passages.remove_repeated_passages(corpus).collect()
    result_by_id = {row.doc_id: row for row in result}

    for doc_id, text in rows:
        row = result_by_id[doc_id]
        assert row.shared_words >= 20 and (row.removed_words > 0) == (
            10 <= doc_id != 30
        )
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        assert row.text == text
    assert all(generate_text(n, 19 + n) in result_by_id[n].text for n in range(30))
    assert result_by_id[49].text == ""
    unchanged_rows = [(row.doc_id, row.text) for row in result if not row.shared_words]
    assert to_multiset(unchanged_rows) == to_multiset(
        row[:2] for row in short_overlap_rows + EDGE_CASE_ROWS
    )


def test_rows_with_duplicate_ids_contain_only_their_own_chunks(
    spark, at_scale, monkeypatch
):
    materialized_rows = []

    def capture_and_materialize(df):
        materialized_rows.extend(df.collect())
        return materialize(df)

    monkeypatch.setattr(passages, "materialize", capture_and_materialize)
    texts = [generate_text(seed, 80) for seed in range(40)]
    rows = [(doc_id, text) for doc_id in (1, 2) for text in texts] + [
        (None, texts[0])
    ] * 40
    result = passages.remove_repeated_passages(documents(spark, rows))
    assert to_multiset(result, "doc_id", "removed_words") == {
        (1, 0): 40,
        (2, 80): 40,
        (None, 80): 40,
    }
    assert (
        max(len(row.shared) for row in materialized_rows)
        == digests(*texts).sizes().max()
    )


def test_sample_documents_share_no_long_passages_after_deduplication(
    spark, small_source
):
    doc_id_by_passage = {}
    for row in reports.repeated_passage_removal(spark, small_source).collect():
        words = split_words(row.text)
        for start in range(len(words) - 50):
            assert (
                doc_id_by_passage.setdefault(
                    tuple(words[start : start + 51]), row.doc_id
                )
                == row.doc_id
            )
    assert len(set(doc_id_by_passage.values())) > 150
