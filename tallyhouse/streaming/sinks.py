"""Streaming sinks that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.workspace import materialize


def start_foreach_batch(
    updates_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call `write_batch`, which must be idempotent, with the updated rows and ID of each micro-batch.

    Each batch is materialized first so the stateful operator runs exactly once per batch, whether
    `write_batch` reads the rows twice or skips them because the batch is being replayed after a crash.
    """
    writer = _build_stream_writer(updates_df, output_dir, interval).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(materialize(batch_df), batch_id)
    ).start()


def start_parquet_append(
    df: DataFrame, output_dir: str, table: str, interval: str | None
) -> StreamingQuery:
    """Append every row exactly once to the Parquet table `<output_dir>/<table>`."""
    return (
        _build_stream_writer(df, output_dir, interval)
        .format("parquet")
        .start(f"{output_dir}/{table}")
    )


def _build_stream_writer(
    df: DataFrame, output_dir: str, interval: str | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
