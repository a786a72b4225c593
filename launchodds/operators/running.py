"""Running totals within groups of any size.

A window function processes a whole group in one task, and adaptive query execution can't split it. This module uses
sampled cut points to range-partition hot groups into slices, leaving small groups unsplit. The window runs within
each slice, and the totals of the other slices are added as offsets. The rows are shuffled once; cut points and slice
totals are bounded by ``MAX_CUT_POINTS`` and broadcast. Sampling only affects load balancing: results are exact
regardless of which rows are sampled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from launchodds.functions.numbers import null_as_zero
from launchodds.functions.text import quote_identifier
from launchodds.session import MAX_UNSLICED_ROWS, shuffle_partitions
from launchodds.sources.scratch import materialize

SLICE = "_slice"
MAX_CUT_POINTS = 250_000

_SLICES_PER_PARTITION = 12
# A group with fewer cut points fills only a fraction of one shuffle partition, so it is not split.
_HOT_GROUP_CUT_POINTS = 4
_FAN_OUT = 64


def _search_steps(num_cuts: int) -> list[int]:
    """Return the step sizes, in descending order, for a search over ``num_cuts`` cut points."""
    return [
        _FAN_OUT**level
        for level in reversed(range(num_cuts.bit_length()))
        if _FAN_OUT**level <= num_cuts
    ]


class Slices:
    """Cut points that range-partition the hot groups of a DataFrame into ordered slices.

    The sort columns must be ascending and non-null, the last one must be unique within a group, and the DataFrame
    must be deterministic. ``cuts`` is None if no group needs slicing.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
    ):
        self.keys = list(keys)
        self.cuts: DataFrame | None = None
        self.steps: list[int] = []
        row_count = rows.count()
        if row_count <= MAX_UNSLICED_ROWS.of(rows.sparkSession):
            return
        self.position = struct(
            *[column.alias(f"by_{i}") for i, column in enumerate(order_by)]
        )
        cuts = materialize(self._sample_cuts(rows, order_by, row_count))
        if max_cuts := cuts.agg(F.max("_cuts")).first()[0]:
            self.cuts = cuts
            self.steps = _search_steps(max_cuts)

    def _sample_cuts(
        self, rows: DataFrame, order_by: Sequence[Column], row_count: int
    ) -> DataFrame:
        """Sample and number the cut points of each hot group, adding an upper bound for every search step size."""
        target_cuts = min(
            MAX_CUT_POINTS // 2,
            _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession),
        )
        # Hashing only the tie-breaker ID lets the filter run in the scan, before keys and sort columns are computed.
        sample_hash = xxhash64(
            lit("cut"), order_by[-1], *(self.keys if len(order_by) == 1 else [])
        )
        group_window = Window.partitionBy(*self.keys)
        ordered_window = group_window.orderBy("_from")
        return (
            rows.where(pmod(sample_hash, lit(math.ceil(row_count / target_cuts))) == 0)
            .select(*self.keys, self.position.alias("_from"))
            .limit(MAX_CUT_POINTS)
            .withColumns(
                {
                    "_cut": row_number().over(ordered_window),
                    "_cuts": count("*").over(group_window),
                }
            )
            .withColumns(
                {
                    f"_until_{step}": lead("_from", step).over(ordered_window)
                    for step in _search_steps(MAX_CUT_POINTS)
                }
            )
            .where(col("_cuts") >= _HOT_GROUP_CUT_POINTS)
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``, the count of the group's cut points at or before each row.

        Each join narrows the search by a factor of 64, which avoids comparing a row with every cut point in its group.
        """
        rows = rows.withColumn(SLICE, lit(0))
        for step in self.steps:
            rows = self._narrow(rows, step)
        return rows

    def summarise(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each slice of the hot groups."""
        hot_rows = rows.join(
            broadcast(self.cuts.where("_cut = 1").select(*self.keys)),
            self.keys,
            "left_semi",
        )
        return self.assign(hot_rows).groupBy(*self.keys, SLICE).agg(*aggregates)

    def totals(self, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Sum the values in each slice of the hot groups."""
        return self.summarise(
            rows, *[F.sum(value).alias(name) for name, value in values.items()]
        )

    def _narrow(self, rows: DataFrame, step: int) -> DataFrame:
        cut_index = col("_cut")
        ranges = self.cuts.select(
            *[col(key).alias(f"_key_{key}") for key in self.keys],
            (cut_index - cut_index % (step * _FAN_OUT)).alias("_within"),
            "_cut",
            "_from",
            col(f"_until_{step}").alias("_until"),
        ).where((cut_index % step == 0) & (cut_index != col("_within")))
        join_conditions = [
            *[col(key) == col(f"_key_{key}") for key in self.keys],
            col(SLICE) == col("_within"),
            self.position >= col("_from"),
            col("_until").isNull() | (self.position < col("_until")),
        ]
        joined = rows.join(broadcast(ranges), join_conditions, "left")
        return joined.withColumn(SLICE, coalesce("_cut", SLICE)).drop(*ranges.columns)


class RunningTotals:
    """Sums ``before`` over the preceding rows in each group, and ``overall`` over the whole group.

    For example, ``F.lit(1)`` yields a zero-based rank or the group size. Cut points and slice totals come from narrow
    scans of ``basis``. The sums can then be added to any DataFrame with the same rows, however wide or expensive.
    """

    def __init__(
        self,
        basis: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
        before: Mapping[str, Column],
        overall: Mapping[str, Column] | None = None,
    ):
        self.keys = list(keys)
        self.order = order_by
        self.before = before
        self.values = {**before, **(overall or {})}
        self.slices = Slices(basis, keys, order_by)
        self.carried: DataFrame | None = None
        if self.slices.cuts is not None:
            group_window = Window.partitionBy(*keys).orderBy(SLICE)
            sums = [
                F.sum(name).over(self._frame(name, group_window)).alias(f"_{name}")
                for name in self.values
            ]
            self.carried = materialize(
                self.slices.totals(basis, self.values).select(*keys, SLICE, *sums)
            )

    def _frame(self, name: str, window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(
            Window.unboundedPreceding,
            -1 if name in self.before else Window.unboundedFollowing,
        )

    def _with_other_slices(self, name: str) -> Column:
        return (
            col(name) + null_as_zero(f"_{name}")
            if name in self.before
            else coalesce(f"_{name}", name)
        )

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add a column to ``rows`` for each sum."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        result = self.slices.assign(rows).withColumns(
            {
                name: null_as_zero(F.sum(value).over(self._frame(name, slice_window)))
                for name, value in self.values.items()
            }
        )
        if self.carried is not None:
            result = result.join(broadcast(self.carried), [*self.keys, SLICE], "left")
            result = result.withColumns(
                {name: self._with_other_slices(name) for name in self.values}
            )
        return result.selectExpr(*map(quote_identifier, rows.columns), *self.values)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    before: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``RunningTotals`` columns to a DataFrame that is cheap to recompute."""
    return RunningTotals(rows, keys, order_by, before, overall).add_to(rows)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row.

    Uses ``lag`` within each slice and carries the last row of each slice of a hot group over to the next slice.
    ``rows`` must be cheap to recompute.
    """
    slices = Slices(rows, keys, order_by)
    row_struct = struct(*columns)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    lagged = slices.assign(rows).withColumn(
        "previous", lag(row_struct).over(slice_window)
    )
    if slices.cuts is not None:
        last_rows = slices.summarise(
            rows, max_by(row_struct, struct(*order_by)).alias("_handed")
        )
        boundary_rows = broadcast(
            materialize(last_rows.withColumn(SLICE, col(SLICE) + 1))
        )
        lagged = lagged.join(boundary_rows, [*keys, SLICE], "left").withColumn(
            "previous", coalesce("previous", "_handed")
        )
    return lagged.select(*map(quote_identifier, rows.columns), "previous")
