"""Apply streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from verdigrid.session import defaults
from verdigrid.storage.outputs import write_parquet
from verdigrid.storage.scratch import create_scratch_folder
from verdigrid.storage.store import Draft, Store


def apply_stream(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    stateful: bool = True,
    repeat_replays: bool = False,
) -> None:
    """Call ``apply_batch`` with each micro-batch's new and updated rows and an open transaction, until the stream ends.

    Each commit records its batch ID, so batches that Spark replays after a restart are skipped. If a replay
    can contain more rows than the original batch, set ``repeat_replays`` and make ``apply_batch`` idempotent.
    The query stops once all available data is processed, unless ``every`` sets a trigger interval such as
    '1 minute'.
    """
    spark = store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(spark) as folder:
            if stateful:
                # State only advances when the batch is evaluated, even on replay. Materialize it to evaluate it once.
                write_parquet(batch_df, f"{folder}/batch")
                batch_df = spark.read.schema(batch_df.schema).parquet(f"{folder}/batch")
            if (
                repeat_replays or batch_id > store.properties.get("batch", -1)
            ) and not batch_df.isEmpty():
                with store.commit(f"batch {batch_id}") as txn:
                    txn.properties["batch"] = batch_id
                    apply_batch(batch_df, txn)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with defaults(spark):
        query = writer.option("checkpointLocation", f"{store.root}/_stream").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any(store.history()):
        with store.commit("no input yet") as txn:
            apply_batch(spark.createDataFrame([], stream_df.schema), txn)
