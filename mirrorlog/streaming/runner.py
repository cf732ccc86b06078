"""Run streaming queries with sinks that commit each batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Called with a micro-batch and its ID. After a failure, Spark retries the last batch with the same ID.
BatchSink = Callable[[DataFrame, str], None]


def start_stream(
    stream: DataFrame, sink: BatchSink, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query from `checkpoint`, triggering a batch every `interval`.

    Without an interval, the query processes all available input and stops. Spark marks a batch as committed only
    after the sink returns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint. Prefix the query ID so new batches aren't mistaken for retries.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, f"{query_id}/{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_stream(stream: DataFrame, sink: BatchSink, checkpoint: str) -> None:
    """Process all input that has arrived since the last call with this `checkpoint`, then stop."""
    await_termination(start_stream(stream, sink, checkpoint))
