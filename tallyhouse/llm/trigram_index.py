"""An inverted index from trigrams to the texts that contain them.

The index is sharded by text: each posting list covers one block of at most a few hundred texts.
This keeps groups small even for a trigram that occurs in every text. Queries run per shard.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import Batches, map_partitions
from tallyhouse.llm.hashing import LOWER_CASE
from tallyhouse.llm.lists import Lists
from tallyhouse.llm.trigram_query import AllOf, Query, trigrams_of


def build_index(
    documents: DataFrame, trigrams: Collection[int] | None = None
) -> DataFrame:
    """Build (`shard`, `trigram`, `postings`) rows, where a posting is the `xxhash64` of a text.

    All trigrams of every text are indexed by default; pass `trigrams` to index only those needed
    for a one-off search. Shard IDs depend on the input partitioning, so write the index to a
    table before searching it.
    """
    selected_trigrams = None if trigrams is None else sorted(trigrams)

    def build_posting_lists(blocks: Batches) -> Iterator[tuple]:
        is_selected = np.zeros(1 << 24, bool)
        is_selected[slice(None) if selected_trigrams is None else selected_trigrams] = (
            True
        )
        for block_id, block in enumerate(blocks):
            texts = Lists.of_bytes(block["text"])
            # A trigram that spans two texts only adds a false positive, which the index allows.
            data = np.pad(LOWER_CASE.take(texts.values), (0, 2)).astype(np.uint32)
            packed = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            text_trigrams = texts.holding(packed).where(is_selected.take(packed))
            distinct, _ = text_trigrams.holding(
                text_trigrams.values.astype(np.uint64)
            ).tally()
            order = np.argsort(distinct.values, kind="stable")
            block_trigrams, starts = np.unique(
                distinct.values[order], return_index=True
            )
            postings = block["text_hash"].to_numpy()[distinct.owners()[order]]
            offsets = np.append(starts, len(order))
            yield np.full(len(block_trigrams), block_id), block_trigrams, Lists(
                postings, offsets
            )

    texts = documents.select("text", F.xxhash64("text").alias("text_hash"))
    postings_df = map_partitions(
        texts, build_posting_lists, "block long, trigram int, postings array<long>"
    )
    shard = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")
    return postings_df.select(shard.alias("shard"), "trigram", "postings")


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each `text_hash` that matches any query, with the matching query IDs in `numbers`."""
    query_trigrams = set().union(*map(trigrams_of, queries.values()))
    postings_map = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("lists")
    shards = (
        index.where(F.col("trigram").isin(sorted(query_trigrams)))
        .groupBy("shard")
        .agg(postings_map)
    )
    results = [
        F.struct(
            F.lit(query_id).alias("number"), _evaluate_postings(query).alias("texts")
        )
        for query_id, query in queries.items()
    ]
    results_array = F.array(*results).cast(
        "array<struct<number int, texts array<long>>>"
    )
    hits = shards.select(F.inline(results_array)).select(
        "number", F.explode("texts").alias("text_hash")
    )
    return hits.groupBy("text_hash").agg(F.collect_set("number").alias("numbers"))


def _evaluate_postings(query: Query) -> Column:
    if isinstance(query, int):
        return F.coalesce(F.col("lists")[query], F.array().cast("array<long>"))
    merge = F.array_intersect if isinstance(query, AllOf) else F.array_union
    return reduce(merge, map(_evaluate_postings, query.terms))
