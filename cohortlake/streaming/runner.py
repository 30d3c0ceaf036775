"""Start streaming queries that process each micro-batch as an audited, replay-safe run."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlake.jobs.base import Context
from cohortlake.session import LOOKUP_OPTIONS, temporary_defaults
from cohortlake.sources.landing import Landing
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.store import Warehouse

# Maximum input bytes per micro-batch, for streams that do not depend on input order.
BATCH_BYTES = 256 * 1024**3

# State is unbounded without a watermark, so keep it on disk in RocksDB instead of on the heap.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[Context, Run, DataFrame], None]


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE for a micro-batch, since the streaming plan itself cannot use it."""
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def start_stream(
    context: Context,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
    mode: Literal["append", "update"] = "append",
) -> StreamingQuery:
    """Start a stream from its checkpoint, passing each micro-batch to ``handler`` as one run.

    A micro-batch replayed after a restart keeps its run ID, so the handler can identify rows it
    has already written. With a trigger interval, ``settings.now`` advances by the elapsed time.

    Args:
        context: Job context with the landing zone, warehouse and settings.
        name: Stream name, used in the run ledger and for the checkpoint directory.
        stream_df: The streaming DataFrame.
        handler: Callback that processes each micro-batch.
        every: Trigger interval such as ``"1 minute"``. If omitted, the stream processes all
            available data and stops.
        mode: Output mode. ``"update"`` emits only the changed rows of an aggregation.
    """
    start_time = time.monotonic()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        landing = Landing(spark, context.landing.root, context.landing.cutoff)
        warehouse = Warehouse(spark, context.warehouse.root)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"{query_id}-{batch_id}"
        now = context.settings.now + timedelta(
            seconds=time.monotonic() - start_time if every else 0
        )
        with _enable_adaptive_execution(spark), warehouse.ledger.run(
            name, "streaming", run_id
        ) as run:
            handler(
                Context(landing, warehouse, context.settings).with_settings(now=now),
                run,
                batch_df,
            )

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session config at startup.
    with temporary_defaults(context.spark, _ROCKSDB_STATE_OPTIONS | LOOKUP_OPTIONS):
        return writer.start(
            checkpointLocation=f"{context.warehouse.root}/system/streams/{name}"
        )
