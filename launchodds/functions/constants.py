"""Array literals built from Python lists.

``F.lit`` makes one JVM call per element, which is slow for vocabularies and feature lists. These helpers pass the
whole list in one call, and the optimizer constant-folds the result into the same literal.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit


def string_array(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal, which may be empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Return an ``array<double>`` literal, which may be empty."""
    return from_json(lit(json.dumps(list(map(float, values)))), "array<double>")


def name_at(names: Iterable[str], index: Column | str) -> Column:
    """Return the name at a 0-based index."""
    return get(string_array(names), index)
