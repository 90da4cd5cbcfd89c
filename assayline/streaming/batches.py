"""Micro-batch stream processing with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from assayline.errors import AssaylineError, FeedError
from assayline.sources.warehouse import Warehouse


def process_available_batches(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Pass all data since the last run to ``write_batch``, which writes it to ``table``, then stop.

    Spark replays an interrupted batch under the same name, so ``write_batch`` must be idempotent.
    Any ``AssaylineError`` it raises is propagated to the caller unwrapped.
    """
    checkpoint = warehouse.checkpoint_folder(table)
    # A new checkpoint restarts batch IDs at 0, so new batches would be skipped as already committed.
    if not warehouse.files.exists(f"{checkpoint}/metadata") and warehouse.has_append(
        table, _batch_name(0)
    ):
        raise FeedError(
            f"table {table} holds streamed rows, but its checkpoint is gone; run a full refresh"
        )
    batch_errors: list[AssaylineError] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df, _batch_name(batch_id))
        except AssaylineError as error:
            batch_errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException as query_error:
        raise (batch_errors[0] if batch_errors else query_error) from None
    finally:
        query.stop()


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
