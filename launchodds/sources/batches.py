"""Incremental Parquet table partitioned by batch ID."""

import math
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from launchodds.errors import MissingInputError
from launchodds.operators.joins import LookupTable
from launchodds.operators.reshape import get_latest_rows
from launchodds.operators.small import literal_table
from launchodds.session import STATE_BUCKETS
from launchodds.sources import storage
from launchodds.sources.buckets import BUCKET, Buckets

_BATCH_FOLDER_PATTERN = re.compile(r"batch=(-?\d+)")


class BatchTable:
    """Table with one ``batch=N`` partition per batch, committed once Spark writes its ``_SUCCESS`` marker.

    Readers never see a partial batch, and writing a replayed batch is idempotent. This is enough to give a
    ``foreachBatch`` sink exactly-once semantics. Only one writer at a time is supported.

    With a declared ``schema``, the table reads as empty before its first batch. With a ``key``, rows are
    bucketed by that key and upserted, unless ``replaces`` is False. In all other cases, each batch's
    rows are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        key: str | None = None,
        replaces: bool = True,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.key = key
        self.replaces = replaces

    @cached_property
    def _buckets(self) -> Buckets:
        """The bucketing spec. The bucket count comes from the session config on first write and is then fixed."""
        metadata_path = storage.join(self.folder, "_buckets")
        if not (num_buckets := storage.read_text(self.spark, metadata_path)):
            storage.write_text(
                self.spark,
                metadata_path,
                num_buckets := str(STATE_BUCKETS.of(self.spark)),
            )
        return Buckets(self.key, int(num_buckets))

    def _path(self, batch_id: int) -> str:
        return storage.join(self.folder, f"batch={batch_id}")

    def _has(self, batch_id: int) -> bool:
        return storage.exists(
            self.spark, storage.join(self._path(batch_id), "_SUCCESS")
        )

    def _begun(self, after: float, before: float) -> list[int]:
        matches = map(
            _BATCH_FOLDER_PATTERN.fullmatch, storage.children(self.spark, self.folder)
        )
        return sorted(
            int(match[1])
            for match in matches
            if match and after < int(match[1]) < before
        )

    def batches(self, after: float = -math.inf, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(filter(self._has, self._begun(after, before)))

    def latest(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return next(filter(self._has, reversed(self._begun(-math.inf, before))), None)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return the stored rows."""
        if not self._has(batch_id):
            writer = self._buckets.writer(df) if self.key else df.write
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(self._path(batch_id), mode="overwrite")
        return (
            self.spark.read.schema(df.schema)
            .parquet(self._path(batch_id))
            .select(*df.columns)
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame as the next batch and return the stored rows."""
        latest_id = self.latest()
        return self.write(0 if latest_id is None else latest_id + 1, df)

    def rows_of(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column and, for keyed tables, the bucket column."""
        schema = self.schema and f"{self.schema}, batch int" + (
            f", {BUCKET} int" if self.key else ""
        )
        if batch_ids:
            return self.spark.read.load(
                list(map(self._path, batch_ids)),
                "parquet",
                schema,
                basePath=self.folder,
            )
        if schema:
            return literal_table(self.spark, [], schema)
        raise MissingInputError(f"The table at {self.folder} has no complete batch.")

    def last(self, before: float = math.inf) -> DataFrame:
        """Read only the latest batch. Intended for unkeyed tables where each batch is a full snapshot."""
        latest_id = self.latest(before)
        return self.rows_of([] if latest_id is None else [latest_id]).drop("batch")

    def read(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table state before a batch. Pass distinct keys as ``among`` to filter with bucket pruning."""
        compacted_id = self._compacted().latest(before)
        if compacted_id is None:
            df = self.rows_of(self.batches(before=before))
        else:
            df = self._compacted().rows_of([compacted_id])
            if uncompacted_ids := self.batches(compacted_id, before):
                df = df.unionByName(self.rows_of(uncompacted_ids))
        if not self.key:
            return df.drop("batch")
        if among is not None:
            key_lookup = LookupTable(among.select(self.key), [self.key])
            df = self._buckets.touched(df, key_lookup.table)
            df = key_lookup.join_to(df, df.columns, "left_semi")
        return (
            get_latest_rows(df, self.key, [col("batch")]) if self.replaces else df
        ).drop("batch", BUCKET)

    def compact(self) -> None:
        """Write a compacted snapshot that later reads start from. Nothing is deleted."""
        latest_id = self.latest()
        if latest_id is not None:
            self._compacted().write(latest_id, self.read())

    def _compacted(self) -> "BatchTable":
        snapshots = BatchTable(
            self.spark, storage.join(self.folder, "compacted"), self.schema, self.key
        )
        if self.key:
            snapshots._buckets = self._buckets
        return snapshots
