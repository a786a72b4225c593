"""Parsers for the catalog's list literals, ``['A', "B's"]``, and tag literals, ``{'A': 12}``.

A JSON parser is unsuitable: a backslash here makes the next character literal, so ``\\n`` is an ``n``, and values
that don't fully match the column's format must be treated as empty. Repeated groups use possessive quantifiers, so
long or malformed input is matched in linear time without overflowing the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_IN_SINGLE_QUOTES = r"[^'\\]*(?:\\.[^'\\]*)*+"
_IN_DOUBLE_QUOTES = r'[^"\\]*(?:\\.[^"\\]*)*+'
_STRING = rf"""(?:'{_IN_SINGLE_QUOTES}'|"{_IN_DOUBLE_QUOTES}")"""
_TAG = rf"{_STRING}\s*:\s*(-?\d+)"

_LIST_FORM = rf"(?s)\A\s*\[\s*(?:{_STRING}(?:\s*,\s*{_STRING})*+\s*)?\]\s*\z"
_TAG_FORM = rf"(?s)\A\s*\{{\s*(?:{_TAG}(?:\s*,\s*{_TAG})*+\s*)?\}}\s*\z"

_SKIP_TO_QUOTE = r"""(?s)\G(?>[^'"]*)"""
_NEXT_CONTENT = (
    rf"""{_SKIP_TO_QUOTE}['"]((?<='){_IN_SINGLE_QUOTES}|{_IN_DOUBLE_QUOTES})."""
)
_NEXT_VOTES = _SKIP_TO_QUOTE + _TAG


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _extract_matches_sql(column: str, format_pattern: str, item_pattern: str) -> str:
    return f"regexp_extract_all(if({column} RLIKE {_sql_string_literal(format_pattern)}, {column}, ''), {_sql_string_literal(item_pattern)}, 1)"


def _extract_strings(column: str, format_pattern: str) -> Column:
    matches_sql = _extract_matches_sql(column, format_pattern, _NEXT_CONTENT)
    unescaped_sql = rf"transform({matches_sql}, content -> regexp_replace(content, '(?s)\\\\(.)', '$1'))"
    return expr(rf"if(contains({column}, '\\'), {unescaped_sql}, {matches_sql})")


def parse_list_items(column: str) -> Column:
    """Extract a list literal's strings in source order. Null or malformed input yields an empty array."""
    return _extract_strings(column, _LIST_FORM)


def parse_tag_names(column: str) -> Column:
    """Extract a tag literal's names in source order. Null or malformed input yields an empty array."""
    return _extract_strings(column, _TAG_FORM)


def parse_tag_votes(column: str) -> Column:
    """Extract a tag literal's vote counts, in the same order as ``parse_tag_names``."""
    return expr(_extract_matches_sql(column, _TAG_FORM, _NEXT_VOTES)).try_cast(
        "array<bigint>"
    )
