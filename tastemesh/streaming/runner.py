"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tastemesh.sources.workspace import checkpoint


def run_streams(
    writers: dict[str, DataStreamWriter], output: str, every: str | None = None
) -> None:
    """Run streaming queries from their checkpoints until all terminate or one fails.

    Args:
        writers: stream writers, keyed by the name of their checkpoint directory under ``output``.
        every: a processing-time trigger interval, such as ``"5 minutes"``, to run indefinitely.
            If omitted, the queries process all available data and then stop.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{output}/progress/{name}")
            queries.append(writer.trigger(**trigger).start())
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def append_to_tables(
    streams: dict[str, DataFrame], output: str, every: str | None = None
) -> tuple[DataFrame, ...]:
    """Append each stream exactly once to a Parquet table of the same name; see ``run_streams``."""
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{output}/{name}")
        for name, df in streams.items()
    }
    run_streams(writers, output, every)
    return tuple(
        df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")
        for name, df in streams.items()
    )


def run_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    stateful: bool = False,
) -> None:
    """Call ``batch_handler`` with each micro-batch and its 1-based number; see ``run_streams``.

    After a restart, the last batch may be replayed with the same rows and number. Batches of a
    ``stateful`` stream are materialised first, since state is committed only if every row is read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(checkpoint(batch_df) if stateful else batch_df, batch_id + 1)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    run_streams({"batches": writer}, output, every)
