"""Keyword matching and display formatting."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_number,
    format_string,
    lit,
    regexp_replace,
    split,
    substr,
    transform,
    upper,
    when,
)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. Flag names come from the data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _keyword_pattern(keywords: Iterable[str]) -> str:
    return "|".join(map(re.escape, keywords))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of the keywords as a substring, ignoring word boundaries."""
    return text.rlike(_keyword_pattern(keywords))


def starts_with_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text starts with any of the keywords."""
    return text.rlike(rf"\A(?:{_keyword_pattern(keywords)})")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def capitalize_words(text: Column) -> Column:
    """Uppercase the first character of each space-separated word, leaving the rest unchanged."""
    words = transform(
        split(text, " "),
        lambda word: concat(upper(word.substr(1, 1)), substr(word, lit(2))),
    )
    return array_join(words, " ")


def format_price(price: Column) -> Column:
    """Format a price as dollars and cents, or ``Free`` if it is 0."""
    return when(price == 0, "Free").otherwise(format_string("$%.2f", price))


def format_count(count: Column | str) -> Column:
    """Format a count as an integer with thousands separators."""
    return format_number(count, 0)


def format_percent(fraction: Column) -> Column:
    """Format a fraction between 0 and 1 as a percentage with one decimal place."""
    return format_string("%.1f%%", fraction * 100.0)
