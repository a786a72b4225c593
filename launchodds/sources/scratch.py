"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from launchodds.errors import MissingInputError
from launchodds.sources import storage

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            storage.join(storage.qualify_path(spark, configured_dir), "")
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise MissingInputError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="launchodds-"))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return storage.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers of wide tables benefit from column pruning."""
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
