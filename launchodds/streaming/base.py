"""Shared streaming components: file sources with declared schemas and fault-tolerant sinks."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from launchodds.sources import schemas, storage
from launchodds.sources.batches import BatchTable
from launchodds.sources.deliveries import watch_folder
from launchodds.sources.tables import conform_to_schema, read_table

# Batch ID for a job's initial state; streaming batch IDs start at 0.
INITIAL_BATCH_ID = -1
BATCHES_PER_COMPACTION = 200

_ROWS_PER_FILE = 1_000_000


def watch_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the input table's declared schema."""
    schema = schemas.TABLES[table_name]
    return conform_to_schema(
        watch_folder(spark, folder, "parquet", schemas.ddl(schema), files_per_batch),
        schema,
    )


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, landing_dir: str, batches: int
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for backfills.

    Rows arrive in no particular order and may be duplicated if an earlier copy to ``landing_dir`` was interrupted.
    """
    df = read_table(spark, data_dir, table_name)
    files_per_batch = max(1, math.ceil(df.count() / batches / _ROWS_PER_FILE))
    if not storage.exists(spark, storage.join(landing_dir, "_SUCCESS")):
        df.repartition(batches * files_per_batch).write.parquet(
            landing_dir, mode="append"
        )
    return watch_table(spark, landing_dir, table_name, files_per_batch)


class StreamJob(ABC):
    """Base class for a ``foreachBatch`` job that stores its tables and checkpoint in one folder.

    On restart, Spark replays the unfinished batch with the same ID. ``process`` depends only on earlier
    batches and writes through ``BatchTable``, which gives exactly-once results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.checkpoint = storage.join(self.folder, "checkpoint")
        self._growing: list[BatchTable] = []

    def table(
        self,
        name: str,
        schema: str | None = None,
        key: str | None = None,
        replaces: bool = True,
    ) -> BatchTable:
        """Register a periodically compacted table that each batch appends to or, with a key, upserts into."""
        self._growing.append(
            BatchTable(
                self.spark, storage.join(self.folder, name), schema, key, replaces
            )
        )
        return self._growing[-1]

    def sums(self, name: str, schema: str) -> BatchTable:
        """Return a table of running sums to which each batch writes a full snapshot."""
        return BatchTable(self.spark, storage.join(self.folder, name), schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._deliver)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _deliver(self, rows: DataFrame, batch_id: int) -> None:
        self.process(rows, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self._growing:
                table.compact()


def deduplicate_batch(
    rows: DataFrame, sink: BatchTable, batch_id: int, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Deduplicate a micro-batch by key, both within the batch and against earlier batches in ``sink``.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire streaming state. They do share a
    timestamp, so this anti-joins against the stored table instead, filtered to the batch's time range.
    """
    deduped = rows.dropDuplicates(list(keys))
    if sink.latest(before=batch_id) is None:
        return deduped
    start, end = rows.selectExpr(
        f"string(min({ts_col}))", f"string(max({ts_col}))"
    ).first()
    return deduped.join(
        sink.read(before=batch_id).where(col(ts_col).between(start, end)),
        list(keys),
        "left_anti",
    )


def update_running_sums(
    sums_table: BatchTable, batch_id: int, deltas_df: DataFrame, keys: Sequence[str]
) -> None:
    """Write a new snapshot of running sums by key, adding the batch's deltas to the previous snapshot."""
    combined_df = sums_table.last(before=batch_id).unionByName(deltas_df)
    sum_exprs = [
        F.sum(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    sums_table.write(batch_id, combined_df.groupBy(*keys).agg(*sum_exprs))
