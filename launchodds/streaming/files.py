"""Streaming ingestion and labelling of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from launchodds.catalog.ingest import ingest
from launchodds.catalog.labels import label
from launchodds.session import run_in_parallel
from launchodds.sources.deliveries import list_batch_files
from launchodds.streaming.base import StreamJob

_LOG_SCHEMA = "file_name string, refusal string, loaded bigint, quarantined bigint, successes bigint"


class FileLabelling(StreamJob):
    """Appends labelled records from a watched directory to ``games`` and logs each file's ingestion status."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.games = self.table("games")
        self.quarantine = self.table("quarantine")
        self.log = self.table("log", _LOG_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest_result = ingest(list_batch_files(self.spark, self.checkpoint, batch_id))
        loaded, quarantined = run_in_parallel(
            self.spark,
            [
                lambda: self.games.write(batch_id, label(ingest_result.loaded)),
                lambda: self.quarantine.write(batch_id, ingest_result.quarantined),
            ],
        )
        events = (
            ingest_result.files.selectExpr(
                "file_name",
                "refusal",
                "0 AS loaded",
                "0 AS quarantined",
                "0 AS successes",
            )
            .union(loaded.selectExpr("file_name", "NULL", "1", "0", "success"))
            .union(quarantined.selectExpr("file_name", "NULL", "0", "1", "0"))
        )
        counts = [
            F.sum(name).alias(name) for name in ("loaded", "quarantined", "successes")
        ]
        self.log.write(
            batch_id,
            events.groupBy("file_name").agg(F.max("refusal").alias("refusal"), *counts),
        )

    def read(self) -> DataFrame:
        status = when(col("refusal").isNull(), "loaded").otherwise("refused")
        return self.log.read().select(
            "file_name", status.alias("status"), "loaded", "quarantined", "successes"
        )
