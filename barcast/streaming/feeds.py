"""Shared helpers for reading feeds and running streaming queries.

A feed is a landing folder for Parquet files. Every job keeps its tables and its checkpoint in one
output folder, and resumes from that checkpoint when restarted with the same folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barcast.sources.scratch import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query keeps polling for input; without one it
    processes the available data and stops. ``bytes_per_batch`` limits the input per micro-batch.
    """

    interval: str | None = None
    bytes_per_batch: int | None = None

    def source_options(self) -> dict[str, object]:
        """Return file source options, overriding Spark's default of skipping week-old files."""
        limit = (
            {}
            if self.bytes_per_batch is None
            else {"maxBytesPerTrigger": self.bytes_per_batch}
        )
        return {"maxFileAge": "36500d", **limit}


AVAILABLE_NOW = TriggerConfig()


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files in ``folder`` and its subfolders, regardless of file age."""
    reader = spark.readStream.schema(schema).options(**trigger.source_options())
    return reader.parquet(folder, recursiveFileLookup=True)


def build_stream_writer(
    stream_df: DataFrame, output: str, trigger: TriggerConfig
) -> DataStreamWriter:
    """Build a stream writer that uses ``trigger`` and stores its checkpoint under ``output``."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    if trigger.interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger.interval)


def iter_possible_replay_flags() -> Iterator[bool]:
    """Yield whether each micro-batch of a run could be a replay; only the first can be."""
    return chain([True], repeat(False))


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    output: str,
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch. A restart may replay the last batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = build_stream_writer(stream_df, output, trigger).outputMode(output_mode)
    return writer.foreachBatch(process_with_cleanup).start()
