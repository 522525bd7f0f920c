"""A streaming sink that applies each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hiremart.runtime.scratch import materialize, scratch_scope
from hiremart.runtime.session import FILE_LISTING_SETTINGS, default_settings
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import Table


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a warehouse.

    ``name`` identifies the job's checkpoint and progress, so it must be stable across runs.
    ``creates`` lists the tables that the job owns, which are created empty if missing.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[Draft, DataFrame], None]
    creates: tuple[Table, ...] = ()
    output_mode: str = "append"

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available data and stops.

        Spark may replay the last batch after a restart. The batch ID is committed atomically with
        the batch's writes, so a replayed batch is detected and not applied twice.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                # Materialize replayed batches too, since Spark saves streaming state during evaluation.
                materialized_df = materialize(batch_df, warehouse.spark)
                if batch_id > warehouse.progress(self.name):
                    with warehouse.transaction() as draft:
                        self.apply_batch(draft, materialized_df)
                        draft.progress[self.name] = batch_id

        with warehouse.transaction() as draft:
            draft.create(*self.creates)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (warehouse.root / f"streams/{self.name}").uri)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with default_settings(
            warehouse.spark, FILE_LISTING_SETTINGS | warehouse.shuffle_settings
        ):
            self.start(warehouse).awaitTermination()
