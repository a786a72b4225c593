"""Spark session defaults and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SEED = 42


@dataclass(frozen=True)
class StrategyThreshold:
    """Size threshold at which an operator switches strategy. The config key in ``setting`` overrides the default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective threshold for the session."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Tables up to this many rows are windowed without skew detection.
MAX_UNSLICED_ROWS = StrategyThreshold("spark.launchodds.unslicedRows", 100_000)
# Lookup tables up to this measured size are broadcast.
BROADCAST_BYTES = StrategyThreshold("spark.launchodds.broadcastBytes", 32 * 2**20)
# Bucket count for new tables that are looked up by key, such as streaming state.
STATE_BUCKETS = StrategyThreshold("spark.launchodds.stateBuckets", 16)

# None of these settings affect results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates ignore exploded rows, so only auto-broadcast based on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and ``spark-submit`` override the SQL defaults; the latter may set the master."""
    builder = SparkSession.builder.appName("launchodds").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    overrides = dict(spark.sparkContext.getConf().getAll()) | dict(settings or {})
    for setting in _SQL_DEFAULTS.keys() - overrides.keys():
        spark.conf.set(setting, _SQL_DEFAULTS[setting])
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
