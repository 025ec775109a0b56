"""Write a stream to a store, with one load per micro-batch.

Exports can arrive days late and must still be processed, so these jobs do not use watermarks. Order state is
kept in the store's tables rather than in executor memory, and each batch looks up and rewrites only the
affected keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadbay.filesystem import Location
from loadbay.sinks.store import Load, Store


def start_load_query[Batch](
    stream: DataFrame,
    store_dir: str,
    write_load: Callable[[Batch, Load], None],
    interval: str | None = None,
    output_mode: str = "append",
    poll: Callable[[Store], Sequence[Batch]] | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch exactly once, even across restarts.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes the available
    data and stops, which suits scheduled runs. With ``poll``, the stream only acts as a trigger and each batch
    returned by ``poll`` becomes a load. ``poll`` must not return data that is already in the store.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{store_dir}/_stream"
    if (
        Store(spark, store_dir).has_load(_load_name(0))
        and not Location(spark, checkpoint_dir).exists()
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is missing, so it is unknown which input {store_dir} already holds."
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, store_dir)
        # Spark replays the last batch if the query stopped between the store commit and the checkpoint commit.
        if store.has_load(_load_name(batch_id)):
            # A stateful stream only commits its state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        batches = [batch] if poll is None else poll(store)
        for batch_number, sub_batch in enumerate(batches, 1):
            with store.load(
                _load_name(batch_id) if batch_number == len(batches) else None
            ) as load:
                write_load(sub_batch, load)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def _load_name(batch_id: int) -> str:
    return f"batch-{batch_id}"
