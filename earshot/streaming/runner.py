"""Write a stream to a store through an idempotent ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from earshot.sources.files import HadoopFolder
from earshot.sources.store import Store

BatchHandler = Callable[[Store, DataFrame], object]


def start(
    source: DataFrame, store: Store, handler: BatchHandler, interval: str | None = None
) -> StreamingQuery:
    """Write each micro-batch of ``source`` to ``store`` using ``handler``, resuming from the last checkpoint.

    With a trigger ``interval`` such as '1 minute' the query keeps running; otherwise it stops once it has caught up.
    """
    if store.note("last_batch") is not None and not HadoopFolder(
        store.spark, store.root
    ).exists("_stream/offsets"):
        raise ValueError(
            f"{store.root}/_stream is gone, and the store cannot be kept current without it"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note("last_batch", -1):
            # Replayed batch: the store committed it but Spark did not. Evaluate it only to update the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction():
            handler(store, batch)
            store.record("last_batch", batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = source.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
