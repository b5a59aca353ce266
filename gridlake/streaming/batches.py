"""Run a stream in micro-batches, with its checkpoint stored in the lakehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlake.runtime.storage import scratch_scope
from gridlake.sources.lakehouse import Lakehouse


def start(
    stream: DataFrame,
    lake: Lakehouse,
    name: str,
    step: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `step(batch, load_id)` for each micro-batch, resuming from the checkpoint of stream `name`.

    The query stops after processing all available data, unless `every` sets a trigger interval
    such as "1 minute". A replayed batch has the same rows and the same `load_id`.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            step(batch, f"{name}_{batch_id:010d}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", lake.progress_folder(name))
        .trigger(**trigger)
        .start()
    )
