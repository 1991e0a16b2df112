"""Run a streaming query that writes to the warehouse.

After a restart, Spark replays the last micro-batch. Every batch handler in this package is
therefore idempotent, even when an earlier attempt only partially completed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.merge import filter_new_rows
from funnelhouse.sources.tables import Table
from funnelhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch settings for a streaming query.

    With an `interval` such as "5 minutes", the query runs until stopped. Without one, it processes
    the available input and terminates. `files_per_batch` splits a backlog into several batches. If
    `frees_copies` is set, each batch first deletes the data copies superseded by earlier batches,
    so readers must finish within one interval.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    frees_copies: bool = False


AVAILABLE_NOW = TriggerConfig()
EVERY_FIVE_MINUTES = TriggerConfig("5 minutes")


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    batch_handler: Callable[[Warehouse, DataFrame], None],
    trigger_config: TriggerConfig,
) -> None:
    """Pass each micro-batch to the handler, resuming from the checkpoint for `name`."""

    def process_batch(batch: DataFrame, _: int) -> None:
        if trigger_config.frees_copies:
            warehouse.free_superseded()
        batch_handler(warehouse, batch)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint_folder(name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def filter_from_batch_min(
    batch: DataFrame, existing_df: DataFrame, column: str
) -> DataFrame:
    """Return the existing rows whose `column` is at least the batch's minimum.

    The predicate is pushed down to the Parquet reader, which skips most files from earlier batches.
    """
    return existing_df.where(F.col(column) >= batch.agg(F.min(column)).scalar())


def append_idempotent(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch: DataFrame
) -> None:
    """Append `rows`, derived from the versions in `batch`, skipping any `seq` already stored."""
    recent_df = filter_from_batch_min(batch, warehouse.read(table), "seq")
    warehouse.append(table, filter_new_rows(recent_df, rows, ["seq"]))
