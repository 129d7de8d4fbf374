"""Landed bulletin files as a stream: cleaned and appended to the stats table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.operators.cleaning import clean_stats
from regioncast.schemas import RAW_BULLETIN_SCHEMA, STATS_SCHEMA
from regioncast.sources.feeds import check_bulletin_files
from regioncast.sources.store import TableStore
from regioncast.streaming.ingest import stream_path

BATCH_PREFIX = "filestream-"


class BulletinFileStream:
    """Appends every landed bulletin file to ``store``'s stats exactly once.

    The schema is declared up front; each micro-batch is cleaned and written as
    the stats batch ``filestream-<batch id>``, so a replayed batch rewrites its
    own folder and the checkpoint keeps processed files from being read again.
    """

    def __init__(self, store: TableStore, check_files: bool = True):
        self.store = store
        self.spark = store.spark
        self.check_files = check_files

    def _check_files(self, batch: DataFrame) -> None:
        """Fail on a landed file whose own columns differ from the declaration.

        The stream reads with the declared schema, which would turn a missing
        column into silent nulls; each new file's footer is compared instead.
        One row per file of the micro-batch reaches the driver.
        """
        files = [r.f for r in batch.select(F.input_file_name().alias("f")).distinct().collect() if r.f]
        if files:
            check_bulletin_files(self.spark, files)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        if self.check_files:
            self._check_files(batch)
        if self.store.current_generation() is None:
            self.store.replace_tables({})
        self.store.append("stats", clean_stats(batch), f"{BATCH_PREFIX}{batch_id:012d}")

    def run(self, landing_path: str, available_now: bool = True, processing_time: str | None = None):
        source = self.spark.readStream.schema(RAW_BULLETIN_SCHEMA).parquet(stream_path(self.spark, landing_path))
        # Validate the raw layout before the query starts.
        clean_stats(source)
        writer = source.writeStream.foreachBatch(self._append).option(
            "checkpointLocation", f"{self.store.root}/_file_stream_progress"
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def appended(self) -> DataFrame:
        """Rows this stream has appended to stats."""
        rows = self.store.read("stats", keep_partitions=True)
        return rows.where(F.col("batch").startswith(BATCH_PREFIX)).select(*STATS_SCHEMA.fieldNames())
