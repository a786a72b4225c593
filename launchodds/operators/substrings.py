"""Substring matching between texts and phrases using only equi-joins.

To avoid a cross join, phrases are grouped by prefix, collecting the distinct phrase lengths for each. Wherever a
prefix occurs in a text, candidate substrings of those lengths are extracted and joined to the phrases on equality.
A text therefore yields at most as many candidates as it has substrings, regardless of how many phrases share a
prefix.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, length, lit, substring

from launchodds.operators.joins import LookupTable
from launchodds.session import STATE_BUCKETS
from launchodds.sources.buckets import BUCKET, Buckets
from launchodds.sources.scratch import new_folder


@dataclass(frozen=True)
class SubstringIndex:
    """An index of each ``text`` and ``rank`` by the ``shortest``-character prefix (``opening``) at every ``start``."""

    starts: DataFrame
    shortest: int
    buckets: Buckets | None = None

    @classmethod
    def of(cls, texts: DataFrame, prefix_length: int) -> "SubstringIndex":
        """Build the index lazily. A text shorter than ``prefix_length`` is indexed once, by its full value."""
        starts = texts.selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, length(text) - {prefix_length - 1}))) AS start",
        )
        return cls(
            starts.selectExpr(
                "*", f"substring(text, start, {prefix_length}) AS opening"
            ),
            prefix_length,
        )

    def stored(self) -> "SubstringIndex":
        """Materialize the index for repeated searches, bucketed so that each reads only the buckets of its prefixes."""
        spark = self.starts.sparkSession
        buckets = Buckets("opening", STATE_BUCKETS.of(spark))
        path = new_folder(spark, "substrings")
        buckets.writer(self.starts).parquet(path)
        schema = self.starts.withColumn(BUCKET, lit(0)).schema
        return replace(
            self, starts=spark.read.schema(schema).parquet(path), buckets=buckets
        )

    def best_containing(self, phrases: DataFrame) -> DataFrame:
        """Return the minimum ``rank`` of the texts that contain each ``phrase``.

        Phrases shorter than ``shortest`` must equal the whole text.
        """
        phrase_lookup = LookupTable(phrases.select("phrase").distinct(), ["phrase"])
        prefix = substring("phrase", 1, self.shortest).alias("opening")
        lengths = collect_set(length("phrase")).alias("lengths")
        prefix_lookup = LookupTable(
            phrase_lookup.table.groupBy(prefix).agg(lengths), ["opening"]
        )
        starts = (
            self.buckets.touched(self.starts, prefix_lookup.table)
            if self.buckets
            else self.starts
        )
        candidates = (
            prefix_lookup.join_to(starts, spread_by=["text"])
            .selectExpr("text", "rank", "start", "explode(lengths) AS length")
            .where("start + length - 1 <= length(text)")
            .selectExpr("substring(text, start, length) AS phrase", "rank")
        )
        return (
            phrase_lookup.join_to(candidates, ["rank"], "left_semi")
            .groupBy("phrase")
            .agg(F.min("rank").alias("rank"))
        )
