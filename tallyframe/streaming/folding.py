"""Apply streaming micro-batches to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame

from tallyframe.sources.versions import VersionedTables
from tallyframe.storage import cached, inline_table

SUMMARY = "summary"

Update = Callable[[DataFrame, DataFrame | None], Mapping[str, DataFrame]]


def fold_stream(stream_df: DataFrame, folder: str, update_fn: Update) -> DataFrame:
    """Apply `update_fn(batch_df, summary_df)` to each available micro-batch and return the latest summary.

    `update_fn` returns the new summary under `SUMMARY` and any rows to append to other tables, keyed by table
    name. All outputs are committed as a single version numbered by batch ID, so a batch that Spark replays after
    a restart is detected and not applied twice. There is no watermark, so late rows are never dropped.
    """
    spark = stream_df.sparkSession
    tables = VersionedTables(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == tables.next_version - 1:
            # Already committed, but upstream stateful operators only save their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = update_fn(batch_df, tables.current(SUMMARY))
        with cached(batch_df) if len(changes) > 1 else nullcontext():
            tables.commit(changes, version=batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/_progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    summary_df = tables.current(SUMMARY)
    return (
        update_fn(inline_table(spark, [], stream_df.schema), None)[SUMMARY]
        if summary_df is None
        else summary_df
    )
