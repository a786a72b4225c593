"""Write job outputs. A rerun overwrites only its own earlier outputs."""

import csv
import io
import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from launchodds.errors import ChangedInputError, UnmanagedOutputError
from launchodds.operators.small import collect_small, materialize_small
from launchodds.sources import scratch, storage
from launchodds.sources.tables import table_version

log = logging.getLogger(__name__)

_WRITE_MARKERS = "_written"
_INPUTS = "_inputs"


def _format_cell(value: Any) -> str:
    if value is None:
        return ""
    text = f"{value:.6g}" if isinstance(value, float) else str(value)
    return " ".join(text.replace("|", "\\|").splitlines())


def markdown_table(df: DataFrame) -> str:
    """Render a small DataFrame as a Markdown table."""
    rows = [df.columns, ["---"] * len(df.columns), *collect_small(df)]
    return "\n".join("| " + " | ".join(map(_format_cell, row)) + " |" for row in rows)


class Output:
    """Writer for a job's output folder.

    ``parquet``, ``csv`` and ``text`` are distributed writes with no row limit. ``summary``, ``json`` and
    ``report`` write single human-readable files from the driver and reject DataFrames too large to collect.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else scratch.new_folder(spark, "output")
        log.info("Results go to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return storage.join(self.folder, name)

    def build_on(self, data_dir: str, *tables: str) -> "Output":
        """Record input table versions for a resumable job, and raise if they have changed since an earlier run."""
        for table in tables:
            path = storage.join(self.folder, _INPUTS, table)
            version = table_version(self.spark, data_dir, table)
            if not (recorded_version := storage.read_text(self.spark, path)):
                storage.write_text(self.spark, path, version)
            elif recorded_version != version:
                raise ChangedInputError(
                    f"{self.folder} was built from another {table}; choose a new output folder."
                )
        return self

    def _claim(self, name: str) -> str:
        """Return an output path and mark it as safe to overwrite. Raise if it already exists without a marker."""
        path = self.path(name)
        marker_path = storage.join(self.folder, _WRITE_MARKERS, name)
        if not storage.exists(self.spark, marker_path):
            if storage.exists(self.spark, path):
                raise UnmanagedOutputError(
                    f"{path} exists and isn't an earlier result; choose another output folder."
                )
            storage.make_folder(self.spark, marker_path)
        return path

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and return the stored rows."""
        path = self._claim(f"{name}.parquet")
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write RFC 4180 files to the folder ``<name>.csv``, preserving quotes, whitespace and line breaks."""
        df.write.csv(
            self._claim(f"{name}.csv"),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def text(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame with a single string column as text files in the folder ``name``."""
        df.write.mode("overwrite").text(self._claim(name))

    def summary(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small DataFrame to a single ``<name>.csv`` file in row order, and return it materialized."""
        df = materialize_small(df)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [df.columns, *collect_small(df)]
        )
        storage.write_text(self.spark, self._claim(f"{name}.csv"), buffer.getvalue())
        return df

    def json(self, name: str, document: Any) -> None:
        """Write the document to a single ``<name>.json`` file."""
        text = json.dumps(document, indent=2, ensure_ascii=False)
        storage.write_text(self.spark, self._claim(f"{name}.json"), text + "\n")

    def report(self, title: str, sections: Mapping[str, DataFrame | str]) -> None:
        """Write ``report.md``, with a small table or a paragraph under each heading."""
        parts = [f"# {title}"]
        for heading, content in sections.items():
            parts += [
                f"## {heading}",
                content if isinstance(content, str) else markdown_table(content),
            ]
        storage.write_text(
            self.spark, self._claim("report.md"), "\n\n".join(parts) + "\n"
        )
