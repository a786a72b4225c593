"""Lookup joins that handle skewed join keys and large lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from launchodds.functions.text import quote_identifier
from launchodds.session import BROADCAST_BYTES, shuffle_partitions
from launchodds.sources.scratch import materialize

_SALT = "_salt"
_WORD_BYTES = 8
_TASK_BYTES = 2**20


def _field_bytes(field: StructField) -> str:
    name = quote_identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType | BooleanType):
        return f"{_WORD_BYTES}"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_WORD_BYTES} * (1 + coalesce(array_size({name}), 0))"
    return f"{_WORD_BYTES} + coalesce(octet_length(string({name})), 0)"


def _total_bytes(df: DataFrame) -> int:
    return (
        df.selectExpr(f"sum({' + '.join(map(_field_bytes, df.schema))})").first()[0]
        or 0
    )


class LookupTable:
    """A materialized lookup table that chooses a join strategy based on its estimated size.

    Small tables are broadcast. Otherwise the left side is salted to spread each key across all shuffle
    partitions, and each lookup row is replicated only for the salts that occur with its key: once for a rare
    key, to every partition for a hot key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        df = materialize(df)
        size_bytes = _total_bytes(df)
        self.is_small = size_bytes <= BROADCAST_BYTES.of(df.sparkSession)
        # A small table may have thousands of shuffle partitions. Coalesce to avoid launching a task for each on read.
        self.table = df.coalesce(1 + size_bytes // _TASK_BYTES) if self.is_small else df

    def join_to(
        self,
        df: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        basis: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` can be any join type that drops unmatched lookup rows.

        The salt is a hash of the ``spread_by`` columns. If given, ``basis`` is a cheaper DataFrame with the same
        rows as ``df``, used to find the distinct key and salt pairs.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        salt = pmod(xxhash64(*spread_by), lit(4 * shuffle_partitions(df.sparkSession)))
        salted_keys = (
            (df if basis is None else basis)
            .select(*self.keys, salt.alias(_SALT))
            .distinct()
        )
        salted_lookup = self.table.hint("merge").join(salted_keys, self.keys)
        return (
            df.withColumn(_SALT, salt)
            .join(salted_lookup.hint("merge"), [*self.keys, _SALT], how)
            .drop(_SALT)
        )
