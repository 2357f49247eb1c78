"""Streaming sinks that commit each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.session import apply_defaults
from holdfast.sources.outputs import KeyedTable, VersionedFolder

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch settings. Without an ``interval`` such as ``"1 minute"``, the stream stops once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None


def run_batches(
    stream_df: DataFrame,
    output: VersionedFolder,
    commit_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> None:
    """Run the stream; ``commit_batch`` must write each micro-batch to ``output`` with its batch ID as the version.

    After a restart, Spark replays the last batch, which is skipped if its version is already committed.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if output.version(batch_id):
            # The batch must still be evaluated so that Spark commits the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(batch_df, batch_id)

    run_stream(stream_df, output, commit_once, trigger_config)


def run_stream(
    stream_df: DataFrame,
    output: VersionedFolder,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> None:
    """Start or resume the stream checkpointed in ``output``; a restart may replay the last batch to ``write_batch``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output.path}/_checkpoint"
    )
    # A query copies the session config at startup, so these can be unset afterwards to avoid affecting other streams.
    applied_settings = apply_defaults(stream_df.sparkSession, STATE_DEFAULTS)
    try:
        query = writer.foreachBatch(write_batch).trigger(**trigger).start()
    finally:
        for name in applied_settings:
            stream_df.sparkSession.conf.unset(name)
    query.awaitTermination()


def run_upserts(
    updates_df: DataFrame, keys: Sequence[str], output_dir: str, trigger_config: Pace
) -> DataFrame:
    """Upsert a streaming aggregate into a ``KeyedTable``, writing only the rows changed by each batch."""
    table = KeyedTable(VersionedFolder(updates_df.sparkSession, output_dir), keys)
    run_batches(updates_df, table.folder, table.upsert, trigger_config)
    return table.read(updates_df.schema)
