"""Shared helpers for running streaming jobs.

Input files feed a keyed aggregation in update mode, which emits the new value of each key affected by a micro-batch.
Those values are upserted. They are totals, not increments, so writes are idempotent: a batch replayed after a restart
writes the same rows without double counting. There is no watermark: late rows are never dropped, and the state store
holds one small row per key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.operators.frames import create_local_df
from touchline.schemas import Columns, to_ddl
from touchline.sources.store import Store


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings: process all available files and stop, or poll indefinitely every ``poll_seconds``."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def consume_changes(
    agg_df: DataFrame,
    on_change: Callable[[DataFrame], None],
    target: Store,
    job: str,
    pace: TriggerConfig,
) -> None:
    """Run the streaming aggregation ``agg_df`` and pass each micro-batch's updated rows to ``on_change``.

    ``on_change`` must materialize the rows first and work from that copy: every action on the batch itself would rerun
    the stateful aggregation. The checkpoint is stored in ``target`` under the job name, so a new run resumes from it.
    """
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        agg_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: on_change(batch))
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{target.root}/streams/{job}").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_maintained_table(target: Store, table: str, columns: Columns) -> DataFrame:
    """Read the maintained table, or return an empty DataFrame if it does not exist yet."""
    schema = to_ddl(columns)
    return (
        target.read(table, schema)
        if target.has(table)
        else create_local_df(target.spark, [], schema)
    )


def maintain_table(
    agg_df: DataFrame,
    key: tuple[str, ...],
    target: Store,
    table: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert the output of a streaming aggregation into ``table`` by ``key``, and return the table."""
    consume_changes(
        agg_df, lambda updates: target.upsert(table, updates, key), target, table, pace
    )
    return read_maintained_table(target, table, dict(agg_df.dtypes))
