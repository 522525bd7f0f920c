"""Streaming sources backed by landing folders, and replay of historical rows in arrival order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hiremart.maintenance.change_feed import split_into_time_windows
from hiremart.operators.joins import union_all
from hiremart.runtime.filesystem import Location
from hiremart.sources.csv_files import land_files, decode_binary_files
from hiremart.sources.warehouse import Warehouse
from hiremart.streaming.sink import StreamJob
from hiremart.tables import Table

# Limit the micro-batch size when processing a backlog. Raise maxFileAge because by default Spark
# skips files a week older than the newest one, which can happen with copied files.
_READ_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


class TableInbox:
    """A landing folder for one table's Parquet files, read as a stream."""

    arrival = "received_at"

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        Location(spark, folder).create_folder()
        self.folder = folder
        self.stream = (
            spark.readStream.schema(table.ddl)
            .options(**_READ_STREAM_OPTIONS)
            .parquet(folder)
        )

    def land(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder)


class FileInbox:
    """A landing folder for small text files, each streamed as a row of ``file_name`` and ``content``."""

    arrival = "landed_at"

    def __init__(self, spark: SparkSession, folder: str):
        Location(spark, folder).create_folder()
        self.folder = folder
        self.stream = decode_binary_files(
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(**_READ_STREAM_OPTIONS)
            .load(folder)
        )

    def land(self, df: DataFrame) -> None:
        land_files(df, self.folder)


def replay(
    warehouse: Warehouse,
    job: StreamJob,
    history: Mapping[TableInbox | FileInbox, DataFrame],
    num_windows: int,
) -> None:
    """Backfill a job from historical rows, split by arrival time into equal-length windows.

    The job starts after each window is written and stops once caught up, like a scheduled run.
    """
    arrival_times = union_all(
        df.select(inbox.arrival).toDF("at") for inbox, df in history.items()
    )
    window_filters = split_into_time_windows(arrival_times, num_windows)
    for in_window in window_filters:
        for inbox, df in history.items():
            inbox.land(df.filter(in_window(inbox.arrival)))
        job.catch_up(warehouse)
    if not window_filters:
        job.catch_up(warehouse)
