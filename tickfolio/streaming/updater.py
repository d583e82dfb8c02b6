"""Base class for jobs that update stored tables incrementally."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickfolio.plans.scratch import short_lived_pins
from tickfolio.streaming.tables import AppendTable, KeyedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


class Updater(ABC):
    """Apply numbered loads to the tables under `folder` with exactly-once semantics.

    Use `start` to run from a stream, or `apply` to run from a scheduler. A load reads only data stored by earlier
    loads and is committed only once it has written to `commit_table`, so an interrupted load is safe to retry.
    """

    output_mode = "append"

    def __init__(self, folder: str, commit_table: AppendTable | KeyedTable):
        self.folder = folder
        self._last_written = commit_table

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds `update`. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def update(self, df: DataFrame, load_id: int) -> None:
        """Update the stored tables with one load."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def next_load(self) -> int:
        """Return the last committed load ID plus one, or 0 if no load has been committed."""
        return max(self._last_written.loads(), default=-1) + 1

    def apply(self, df: DataFrame, load_id: int) -> bool:
        """Apply a load unless it is already committed. Return whether it was applied."""
        if load_id >= self.next_load():
            with short_lived_pins(df.sparkSession):
                self.update(df, load_id)
            return True
        if load_id not in self._last_written.loads():
            raise ValueError(
                f"load {load_id} is out of order: the next one must be {self.next_load()} or higher"
            )
        return False

    def start(
        self, *streams: DataFrame, max_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Apply each micro-batch as a load. Without a `trigger`, stop once all available input is processed.

        Spark never coalesces a stream's shuffle partitions and writes state files for each in every batch, so a
        small stream runs much faster with `max_partitions` below the session's shuffle partition count.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.apply(batch_df, batch_id):
                # Upstream stateful operators commit their state only once the batch has been consumed.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
        )
        spark = streams[0].sparkSession
        # A query copies the session config on startup, so the setting can be restored immediately afterwards.
        with _START_LOCK:
            original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
            spark.conf.set(
                _SHUFFLE_PARTITIONS_SETTING,
                min(original_partitions, max_partitions or original_partitions),
            )
            try:
                return writer.start()
            finally:
                spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
