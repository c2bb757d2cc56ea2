"""Helpers for configuring, starting and stopping streaming queries."""

import logging
import math
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from measurelake.operators.sizing import estimate_task_count
from measurelake.session import session_options
from measurelake.settings import StateSettings
from measurelake.storage import files

log = logging.getLogger(__name__)

Options = Mapping[str, str]

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Filter late rows using the watermark from all previous micro-batches. By default Spark excludes
# the most recent one unless a no-data batch or restart intervened, so results depend on timing.
CURRENT_WATERMARK_OPTIONS = {
    f"{_STREAMING_CONF_PREFIX}.statefulOperator.allowMultiple": "false"
}

# Don't run a no-data micro-batch just because the watermark advanced.
NO_IDLE_BATCH_OPTIONS = {
    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "false"
}

_ROCKSDB_STATE_OPTIONS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A plain rename is atomic on a mounted disk; Spark's default spawns several processes per rename.
_MOUNTED_CHECKPOINT_OPTIONS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_ROWS_PER_STATE_PARTITION = 20_000
_HEAP_ROWS_PER_CORE = 500_000

_query_start_lock = threading.Lock()


def choose_state_settings(spark: SparkSession, rows_per_batch: int) -> StateSettings:
    """Size state partitions for the batch volume, using disk if state might not fit on the heap.

    Every stateful task reports a metric for every partition, so metrics grow quadratically with
    the partition count. Partitions outnumber cores only when needed to limit task size.
    """
    partitions_by_volume = math.ceil(rows_per_batch / _ROWS_PER_STATE_PARTITION)
    target_partitions = min(
        partitions_by_volume, estimate_task_count(spark, rows_per_batch)
    )
    return StateSettings(
        partitions=max(
            1,
            min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        ),
        on_disk=rows_per_batch
        > _HEAP_ROWS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def state_options(state: StateSettings) -> dict[str, str]:
    options = dict(_ROCKSDB_STATE_OPTIONS) if state.on_disk else {}
    if state.partitions:
        options["spark.sql.shuffle.partitions"] = str(state.partitions)
    return options


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    options: Options | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a query with its own config overrides, then restore the session config.

    With ``available_now``, the query stops after processing the currently available data.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer
    is_mounted = files.qualify_path(spark, checkpoint).startswith("file:")
    query_options = {
        **(_MOUNTED_CHECKPOINT_OPTIONS if is_mounted else {}),
        **(options or {}),
    }
    with _query_start_lock, session_options(spark, query_options):
        return writer.start(checkpointLocation=checkpoint)


def start_for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    options: Options | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    return start(stream.sparkSession, writer, checkpoint, options)


def start_parquet_append(
    stream: DataFrame, path: str, checkpoint: str, options: Options | None = None
) -> StreamingQuery:
    """Append each row of a stream to a Parquet folder exactly once."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return start(stream.sparkSession, writer, checkpoint, options)


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def report_late_rows(query: StreamingQuery, last_batch_id: int = -1) -> int:
    """Log watermark drops in recent batches after ``last_batch_id``; return the last ID checked."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            if late_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "micro-batch %d: %d rows or groups came too late",
                    last_batch_id,
                    late_count,
                )
    return last_batch_id
