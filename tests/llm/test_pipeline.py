"""Test the pipeline end to end on a corpus with a synthetic case for each stage."""

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
)

BENCHMARK_ITEM = generate_text(500, 40)
CLEAN_DOCS = [
    (seed, generate_text(seed, 60 + seed), "abc"[seed % 3]) for seed in range(100, 160)
]
# The low-quality documents and the password are synthetic test data.
LOW_QUALITY_DOCS = [
    (seed, "### ".join(generate_text(seed, 80).split(" ")), "a") for seed in range(8)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "b"),
    (201, replace_words(CLEAN_DOCS[1][1], [70]), "c"),
]
CONTAMINATED_DOC = (
    202,
    f"{generate_text(202, 50)} {replace_words(BENCHMARK_ITEM, [9, 20])}",
    "a",
)
DOC_WITH_SECRET = (203, f"{generate_text(203, 90)} password=made-up-value", "a")


def test_each_stage_changes_only_targeted_documents(spark, corpus_folder):
    folder = corpus_folder(benchmark=[(1, BENCHMARK_ITEM)])
    stage_dfs = [
        documents(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                DOC_WITH_SECRET,
                *EDGE_CASE_ROWS[:3],
                *EDGE_CASE_ROWS[5:],
            ],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])

    ids_by_stage = [to_multiset(df, "doc_id") for df in stage_dfs]
    blank_rows = [*EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS[-1]]
    for stage, dropped_rows in enumerate(
        [
            LOW_QUALITY_DOCS + blank_rows,
            [*DUPLICATE_DOCS, EDGE_CASE_ROWS[6]],
            [CONTAMINATED_DOC],
            [],
        ]
    ):
        assert ids_by_stage[stage] == ids_by_stage[stage + 1] + to_multiset(
            row[:1] for row in dropped_rows
        )
    redacted_text = DOC_WITH_SECRET[1].replace("made-up-value", "[REDACTED]")
    assert to_multiset(stage_dfs[4], "text", "n_chars") - to_multiset(
        stage_dfs[3], "text", "n_chars"
    ) == to_multiset([(redacted_text, len(redacted_text))])
    assert ids_by_stage[5].keys() <= ids_by_stage[4].keys() and set(
        to_multiset(stage_dfs[5], "text").values()
    ) == {1, 2}


def test_empty_corpus_produces_empty_mix(spark, corpus_folder):
    mixed_df = corpus_pipeline.run(spark, corpus_folder())
    assert (
        mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
        and mixed_df.isEmpty()
    )
