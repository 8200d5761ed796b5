"""Write a stream to warehouse tables with exactly-once semantics for each micro-batch."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorledger.sources.filesystem import FileSystem
from floorledger.sources.scratch import scratch_scope
from floorledger.sources.table import Table
from floorledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a crash, Spark replays the last one with the same batch number and rows.

    If the stream's checkpoint is lost, batch numbers restart and ``progress_id`` changes.
    """

    stream: str
    progress_id: str
    number: int
    rows: DataFrame

    @property
    def name(self) -> str:
        """The identifier for this batch's log entries, stable across retries."""
        return f"{self.stream}-{self.progress_id}-{self.number}"

    @property
    def note(self) -> dict[str, list]:
        """The metadata to commit together with this batch's changes to a table."""
        return {f"{self.stream}_batch": [self.progress_id, self.number]}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch was already committed to the table, based on the stored :attr:`note`."""
        checkpoint_id, last_batch_id = table.current().notes.get(
            f"{self.stream}_batch", (self.progress_id, -1)
        )
        if checkpoint_id != self.progress_id:
            raise RuntimeError(
                f"Stream {self.stream} lost its saved progress and would add to {table.path} again."
            )
        return last_batch_id >= self.number


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Batch], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint in the warehouse.

    ``every`` is the trigger interval, such as ``"5 minutes"``. By default, the stream processes
    all available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_id = _get_checkpoint_id(warehouse, name)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(Batch(name, checkpoint_id, batch_id, batch_df))

    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .outputMode(output_mode)
        .trigger(**trigger)
        .start()
    )


def _get_checkpoint_id(warehouse: Warehouse, name: str) -> str:
    path = f"{warehouse.checkpoint_path(name)}/progress_id"
    fs = FileSystem(warehouse.spark, path)
    if not fs.exists(path):
        fs.create_text(path, uuid.uuid4().hex)
    return fs.read_text(path)
