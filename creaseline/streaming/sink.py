"""Exactly-once streaming sink for lake tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creaseline.sources.lake import Lake


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Lake, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
    afterwards: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint of stream `name`.

    A batch's changes to all tables are committed atomically with its batch ID. Spark replays the
    last batch after a crash, and the stored ID shows whether it was already committed. Use the
    `afterwards` post-commit hook for a step that must see only committed rows.

    With a trigger `interval` such as '1 minute', the stream keeps running. Without one, it
    processes all available input and then stops.
    """
    marker_key = f"streams.{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = lake.mark(marker_key)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # A stateful query commits its state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with lake.transaction() as txn:
            process_batch(txn, batch)
            txn.set_mark(marker_key, batch_id)
        if afterwards:
            afterwards()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
