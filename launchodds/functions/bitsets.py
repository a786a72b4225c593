"""Bitset encoding of small sets, such as a game's genres, for cheap membership tests, grouping and joins."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    array_repeat,
    bit_get,
    call_function,
    concat,
    expr,
    shiftright,
    transform,
    when,
)

from launchodds.functions.constants import name_at, string_array
from launchodds.functions.numbers import null_as_zero

MAX_MEMBERS = 62


def bitset(values: Column | str, universe: Sequence[str]) -> Column:
    """Encode a string array as a bigint in which bit ``i`` is set if the array contains ``universe[i]``."""
    if len(universe) > MAX_MEMBERS:
        raise ValueError(
            f"A bitset holds at most {MAX_MEMBERS} members, not {len(universe)}."
        )

    def set_bit(acc: Column, value: Column) -> Column:
        position = null_as_zero(array_position(string_array(universe), value)).cast(
            "int"
        )
        return acc.bitwiseOR(call_function("shiftleft", expr("1L"), position))

    # Values outside the universe map to bit 0, which the final right shift discards.
    return shiftright(aggregate(values, expr("0L"), set_bit), 1)


def enumerate_subsets(column: str) -> Column:
    """Return an array of all subsets of a bitset column, including the empty set.

    Each step doubles the array by adding the lowest unused member to a copy of every subset found so far.
    """
    remaining_bits = f"({column} - element_at(found, -1))"
    merge_sql = f"concat(found, transform(found, subset -> subset + ({remaining_bits} & -{remaining_bits})))"
    return expr(
        f"aggregate(array_repeat(0, bit_count({column})), array(0L), (found, step) -> {merge_sql})"
    )


class PackedSet:
    """Encodes a subset of a universe of any size as bitset columns ``<name>_bits_0``, ``<name>_bits_1``, etc.

    Only a few bytes per row are shuffled, instead of an array of strings or one column per member.
    """

    def __init__(self, name: str, universe: Sequence[str]):
        offsets = range(0, len(universe), MAX_MEMBERS)
        self.universe = list(universe)
        self.words = {
            f"{name}_bits_{index}": slice(offset, offset + MAX_MEMBERS)
            for index, offset in enumerate(offsets)
        }

    def pack(self, values: Column | str) -> dict[str, Column]:
        """Encode an array column as bitset columns, keyed by column name."""
        return {
            column: bitset(values, self.universe[chunk])
            for column, chunk in self.words.items()
        }

    def tests(self) -> list[str]:
        """Return one SQL expression per member that evaluates to 1 if its bit is set, otherwise 0."""
        sizes = {
            column: len(self.universe[chunk]) for column, chunk in self.words.items()
        }
        return [
            f"int(shiftright({column}, {bit}) & 1)"
            for column, size in sizes.items()
            for bit in range(size)
        ]

    def unpack(self, labels: Sequence[str]) -> Column:
        """Decode the bitsets into an array of labels for the set bits, given one label per member.

        The bitset is passed to the lambda as an argument. The optimizer would inline a captured column, repeating
        all of its upstream parsing for every member.
        """

        def decode_column(column: str, chunk: slice) -> Column:
            def get_label_if_set(bits: Column, position: Column) -> Column:
                return when(
                    bit_get(bits, position) == 1, name_at(labels[chunk], position)
                )

            return array_compact(
                transform(array_repeat(column, len(labels[chunk])), get_label_if_set)
            )

        return concat(
            string_array([]),
            *[decode_column(column, chunk) for column, chunk in self.words.items()],
        )
