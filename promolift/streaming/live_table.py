"""Write streams to stored tables, and replay stored tables as streams."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from promolift.sources.outputs import Outputs, VersionedTable, fingerprint
from promolift.streaming.accumulating import AccumulatingTable

# An interrupted backfill loses at most one micro-batch, so cap the batch size for very large tables.
MAX_FILES_PER_BATCH = 5_000


class LiveTable(ABC):
    """A table maintained by a streaming query, stored in ``outputs`` together with the query's checkpoint.

    On restart, Spark retries the unfinished micro-batch with the same batch id, so ``apply`` must be
    idempotent, even after a partial failure. Restarting on the same folder resumes from the checkpoint.
    """

    name: str
    output_mode = "append"

    def __init__(self, outputs: Outputs) -> None:
        self.outputs = outputs

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if omitted."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start(
            checkpointLocation=f"{self.outputs.folder}/{self.name}_checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data in ``stream_df`` and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


def add_stateful_batch(
    table: AccumulatingTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Add a micro-batch produced by a stateful streaming operator to ``table``."""
    if not table.add(batch_df, batch_id):
        # The state store only commits when the batch is evaluated, so force evaluation even if it is already stored.
        batch_df.write.format("noop").mode("append").save()


def replay(
    source_df: DataFrame, staging_table: VersionedTable, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of at least ``batches`` micro-batches, to backfill a live table.

    The rows are staged as files once. Later calls with the same ``staging_table`` stream those same
    files, so an interrupted backfill can resume. Raises ValueError if the input has changed since it
    was staged, to avoid a stale result.
    """
    spark = source_df.sparkSession
    source_fingerprint = fingerprint(source_df)
    if not staging_table.versions():
        row_count = int(source_fingerprint.partition("-")[0])
        with staging_table.new_version(source_fingerprint) as folder:
            source_df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / batches)
            ).parquet(folder)
    elif staging_table.latest().label != source_fingerprint:
        raise ValueError(
            f"the input has changed since it was replayed into {staging_table.folder}; backfill into a new output "
            "folder, or follow a growing source by giving its stream to the live table's start()"
        )
    file_count = len(staging_table.read(source_df.schema).inputFiles())
    files_per_batch = min(max(1, file_count // batches), MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(staging_table.latest().folder)
