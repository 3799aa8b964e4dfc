"""Tests for deduplicating the game fact table across multiple runs."""

from datetime import date

from tallyhouse.plans.games import lines
from tallyhouse.sources.raw import read_deliveries, read_source
from tallyhouse.streaming.games import QUARANTINED_GAME_LINES, maintain_game_lines
from tallyhouse.streaming.runner import replay_deliveries
from tests.compare import collect_sorted_rows
from tests.datasets import create_dataframe


def create_game_details_df(spark, *seq_game_pairs):
    rows = [(seq, game_id, 1, 7, "A", 1, seq, 0, 0) for seq, game_id in seq_game_pairs]
    return create_dataframe(spark, rows, "game_details")


def test_daily_deduplication_is_incremental_and_idempotent(spark, warehouse):
    monday = date(2023, 1, 2)
    tuesday = date(2023, 1, 3)
    game_rows = [(1, monday), (1, monday), (2, tuesday)]
    games_df = create_dataframe(spark, game_rows, "game_id bigint, game_date_est date")
    detail_rows = [
        (seq, game_id, 1, 7, "A", 1, seq, 0, 0)
        for seq, game_id in enumerate([1, 1, 2, 2, 3, 3])
    ]
    details_df = create_dataframe(spark, detail_rows, "game_details")

    def dedupe_and_get_load_seqs(game_date):
        table = lines.dedupe_game_day(details_df, games_df, warehouse, game_date)
        return [seq for (seq,) in collect_sorted_rows(table.read(), "load_seq")]

    assert dedupe_and_get_load_seqs(monday) == [0, 2, 3, 4, 5]
    assert dedupe_and_get_load_seqs(monday) == [0, 2, 3, 4, 5]
    assert dedupe_and_get_load_seqs(tuesday) == [0, 2, 4, 5]


def test_new_source_rows_are_ingested_without_rewriting_other_partitions(
    spark, warehouse
):
    monday = date(2023, 1, 2)
    tuesday = date(2023, 1, 3)
    games_df = create_dataframe(
        spark, [(1, monday), (5000, tuesday)], "game_id bigint, game_date_est date"
    )
    source_rows = [(50, 1), (99, 1)]
    table = lines.dedupe_game_day(
        create_game_details_df(spark, *source_rows), games_df, warehouse, monday
    )
    monday_files = table.read([0]).inputFiles()

    source_rows += [(7, 5000), (100, 5000), (8, 9000), (9, 9000)]
    lines.dedupe_game_day(
        create_game_details_df(spark, *source_rows), games_df, warehouse, tuesday
    )
    assert collect_sorted_rows(table.read(), "load_seq") == [(7,), (8,), (9,), (50,)]
    assert table.read([0]).inputFiles() == monday_files

    lines.dedupe_game_day(
        create_game_details_df(spark, *source_rows, (1, None)),
        games_df,
        warehouse,
        tuesday,
    )
    assert collect_sorted_rows(table.read(), "load_seq") == [
        (1,),
        (7,),
        (8,),
        (9,),
        (50,),
    ]


def test_streamed_duplicate_with_lower_load_seq_rewrites_only_its_partition(
    spark, warehouse
):
    batches = [
        [(10, 1), (11, None)],
        [(12, 5000), (13, 5001)],
        [(2, 5000), (14, 1), (15, 2)],
    ]
    files_after_batch = []
    for input_dir in replay_deliveries(
        [create_game_details_df(spark, *rows) for rows in batches], warehouse
    ):
        table = maintain_game_lines(
            read_deliveries(spark, input_dir, "game_details"), warehouse
        )
        files_after_batch.append(set(table.read([0]).inputFiles()))
    assert collect_sorted_rows(table.read(), "load_seq") == [(2,), (10,), (13,), (15,)]
    assert files_after_batch[0] == files_after_batch[1] < files_after_batch[2]
    assert collect_sorted_rows(
        warehouse.table(QUARANTINED_GAME_LINES).read()
    ) == collect_sorted_rows(create_game_details_df(spark, (11, None)))


def test_union_of_deduplicated_and_removed_rows_equals_source(
    spark, warehouse, awkward_source
):
    details_df = read_source(spark, awkward_source, "game_details")
    deduped_df = lines.dedupe_game_history(details_df, warehouse).read().drop("copies")
    removed_df = warehouse.table(lines.REMOVED_LINES).read()
    assert not removed_df.isEmpty()
    assert collect_sorted_rows(deduped_df.union(removed_df)) == collect_sorted_rows(
        details_df
    )
