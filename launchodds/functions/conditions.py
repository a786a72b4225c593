"""Conditional expressions: boolean flags, CASE WHEN chains and binning."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return null_as_false(condition).cast("int")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def first_matching_key(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first key whose condition is true, or ``default`` if none match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_keys(cases: Mapping[str, Column]) -> Column:
    """Return an array of the keys whose conditions are true, in input order."""
    labels = array(*[when(condition, label) for label, condition in cases.items()])
    return array_compact(labels.cast("array<string>"))


def bin_by_upper_edge(
    value: Column, edges: Mapping[Any, float], overflow_label: Any = None
) -> Column:
    """Return the value's bin label, given inclusive upper edges in ascending order. Nulls stay null."""
    cases = {label: value <= edge for label, edge in edges.items()}
    return first_matching_key(cases, when(value.isNotNull(), overflow_label))
