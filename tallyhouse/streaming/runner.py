"""Helpers for running streaming queries and replaying data through a file source."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallyhouse.session import scoped_settings
from tallyhouse.sources.tables import Batch
from tallyhouse.sources.warehouse import Warehouse

LIVE_TRIGGER_INTERVAL = "10 seconds"
ROWS_PER_STATE_PARTITION = 250_000

# A backlog can open more windows than fit in the executor heap, so state is kept on local disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Writes a micro-batch. Returns False if it skipped an already committed batch without reading it.
Sink = Callable[[DataFrame, Batch], bool | None]


def run_stream(
    df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    live: bool = False,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to `sink` and return the query on termination; raise if it fails.

    A live run checkpoints every `LIVE_TRIGGER_INTERVAL`. `settings` apply to this stream only.
    `on_progress` is called once per completed micro-batch, before the next one is written.
    """
    last_reported_id, progress_lock = -1, Lock()

    def report_progress(query: StreamingQuery) -> None:
        nonlocal last_reported_id
        with progress_lock:
            progress = on_progress and query.lastProgress
            if (
                progress
                and "addBatch" in progress.durationMs
                and progress.batchId > last_reported_id
            ):
                on_progress(progress)
                last_reported_id = progress.batchId

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so it has the same lifetime as the batch IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        report_progress(df.sparkSession.streams.get(query_id))
        if sink(batch_df, Batch(query_id, batch_id)) is False:
            # Force evaluation: stateful operators commit state only when their output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    trigger = (
        {"processingTime": LIVE_TRIGGER_INTERVAL} if live else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with scoped_settings(
        df.sparkSession, {**_ROCKSDB_STATE_SETTINGS, **(settings or {})}
    ):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        while not query.awaitTermination(timeout=1):
            report_progress(query)
    finally:
        query.stop()
        report_progress(query)
    return query


def limit_state_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps state partitions by the size of the replayed data, `df`.

    Every state partition is committed on every micro-batch, and Spark never coalesces small ones.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    max_partitions = max(
        df.count() // ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    return scoped_settings(
        spark, {conf_key: str(min(max_partitions, int(spark.conf.get(conf_key))))}
    )


def replay_deliveries(
    deliveries: Iterable[DataFrame], warehouse: Warehouse
) -> Iterator[str]:
    """Append each delivery to the landing directory, yielding its path after each write."""
    landing_path = warehouse.path("landing")
    for df in deliveries:
        df.write.mode("append").parquet(landing_path)
        yield landing_path


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for timestamping micro-batch rows."""
    return datetime.now(UTC).replace(tzinfo=None)
