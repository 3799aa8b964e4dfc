"""Learn a labeller's vocabulary from manually flagged documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import Batches, concat_block_results, map_partitions
from tallyhouse.llm.hashing import LETTER_OR_DIGIT, hash_words
from tallyhouse.llm.lists import to_unsigned
from tallyhouse.operators.joins import lookup_join


def find_flagged_terms(
    documents_df: DataFrame,
    flags_df: DataFrame,
    min_documents: int = 5,
    min_flagged_ratio: float = 0.85,
    max_terms: int = 20_000,
) -> np.ndarray:
    """Return truncated hashes of the terms that occur almost exclusively in flagged documents.

    `flags_df` has `doc_id` and a boolean `flagged` for any subset of the corpus. Null flags are
    ignored, and conflicting flags resolve to true. A term must occur in at least `min_documents`
    flagged documents, which must make up at least `min_flagged_ratio` of the labelled documents
    that contain it. The top `max_terms` by flagged document frequency are returned.
    """

    def extract_terms(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        terms, _ = hash_words(block["text"], LETTER_OR_DIGIT).tally()
        return terms.values, terms.for_each_value(np.asarray(block["flagged"]))

    def count_terms(blocks: Batches) -> Iterator[tuple]:
        for terms, flags in concat_block_results(map(extract_terms, blocks)):
            for is_flagged in (False, True):
                unique_terms, counts = np.unique(
                    terms[flags == is_flagged], return_counts=True
                )
                yield unique_terms, counts, counts * is_flagged

    labels_df = (
        flags_df.groupBy("doc_id").agg(F.max("flagged").alias("flagged")).dropna()
    )
    labelled_df = lookup_join(
        documents_df.select("doc_id", "text"), labels_df, ["doc_id"], "inner"
    )
    counts_df = map_partitions(
        labelled_df.drop("doc_id"), count_terms, "term long, seen long, flagged long"
    )
    totals_df = (
        counts_df.groupBy("term").sum("seen", "flagged").toDF("term", "seen", "flagged")
    )
    threshold = F.greatest(F.lit(min_documents), min_flagged_ratio * F.col("seen"))
    top_terms_df = (
        totals_df.where(F.col("flagged") >= threshold)
        .sort(F.desc("flagged"), "term")
        .limit(max_terms)
    )
    return to_unsigned(top_terms_df.toArrow()["term"].combine_chunks())
