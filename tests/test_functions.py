"""Tests for column expressions, using hand-picked strings and round trips through Python's serializers."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, size, sort_array
from launchodds.functions.bitsets import PackedSet, bitset, enumerate_subsets
from launchodds.functions.literals import (
    parse_list_items,
    parse_tag_names,
    parse_tag_votes,
)
from launchodds.functions.numbers import (
    parse_iso_date,
    parse_scientific,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from launchodds.functions.text import capitalize_words, strip
from launchodds.operators.small import literal_table


def evaluate(spark, expression, texts):
    df = literal_table(spark, enumerate(texts), "position int, text string")
    return [
        row.result
        for row in sorted(df.select("position", expression.alias("result")).collect())
    ]


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def random_text(rng, alphabet):
    return "".join(rng.choices(alphabet, k=rng.randint(0, 6)))


def test_parses_list_literals(spark):
    valid_cases = {
        """['A', "B's"]""": ["A", "B's"],
        """[ '' ,' a, b]',"'" ]""": ["", " a, b]", "'"],
        r"['a\nb', 'c\\', '\'', '\u0041']": ["anb", "c\\", "'", "u0041"],
        "['two\nlines', '🎲', '🎲']": ["two\nlines", "🎲", "🎲"],
    }
    # Synthetic inputs that are deliberately malformed.
    malformed = [
        None,
        "",
        "[]",
        "plain",
        "['A', 'B",
        "['A'] x",
        "['A' 'B']",
        "[1]",
        "['A', None]",
        "{'A': 1}",
        r"['A\']",
    ]
    assert_evaluates_to(
        spark, parse_list_items("text"), valid_cases | dict.fromkeys(malformed, [])
    )


def test_parses_tag_names_and_votes(spark):
    texts = [
        """{'A': 12, "B's: 5": 0, '}': -3}""",
        "{}",
        "[]",
        "['A']",
        "{'A': 1.5}",
        "{'A': 1",
        None,
    ]
    assert (
        evaluate(spark, parse_tag_names("text"), texts)
        == [["A", "B's: 5", "}"]] + [[]] * 6
    )
    assert evaluate(spark, parse_tag_votes("text"), texts) == [[12, 0, -3]] + [[]] * 6


def test_lists_and_tags_round_trip_through_repr(spark):
    rng = random.Random(1)
    lists = [
        [random_text(rng, "a'\"\\,:[]{} 1é") for _ in range(rng.randint(0, 4))]
        for _ in range(500)
    ]
    tags = [{name: rng.randint(0, 999) for name in names} for names in lists]
    assert evaluate(spark, parse_list_items("text"), map(repr, lists)) == lists
    assert evaluate(spark, parse_tag_names("text"), map(repr, tags)) == [
        list(votes) for votes in tags
    ]
    assert evaluate(spark, parse_tag_votes("text"), map(repr, tags)) == [
        list(votes.values()) for votes in tags
    ]


def test_parses_long_lists_without_truncation(spark):
    long_list = repr(["entry"] * 50_000)
    escaped = repr(["\\" * 50_000])
    assert evaluate(
        spark, size(parse_list_items("text")), [long_list, long_list[:-1], escaped]
    ) == [50_000, 0, 1]


def test_parses_numbers_and_booleans_strictly(spark):
    text = col("text")
    invalid_integers = [" 7", "+7", "7.0", "1,204", "7\n", "9" * 19]
    assert_evaluates_to(
        spark,
        parse_integer(text),
        {"-7": -7, "007": 7} | dict.fromkeys(invalid_integers),
    )
    assert_evaluates_to(
        spark,
        parse_decimal(text),
        {"4.99": 4.99, "-3": -3.0}
        | dict.fromkeys(["$9.99", "4,99", "1e3", "NaN", "."]),
    )
    assert_evaluates_to(
        spark,
        parse_scientific(text),
        {"5e-2": 0.05, " 1.5 ": 1.5} | dict.fromkeys(["NaN", "Infinity", "1d", ""]),
    )
    assert_evaluates_to(
        spark,
        parse_boolean(text),
        {"True": True, "False": False, "true": None, "1": None},
    )


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "0000-01-01",
        None,
    ]
    assert_evaluates_to(
        spark,
        parse_iso_date("text"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_text_helpers(spark):
    assert_evaluates_to(
        spark, strip(col("text")), {"\t a  b\r\n\u00a0": "a  b", " \n": ""}
    )
    assert_evaluates_to(
        spark,
        capitalize_words(col("text")),
        {"builder's tools & éX": "Builder's Tools & ÉX", "": ""},
    )


def test_bitset_encoding_and_subset_enumeration(spark):
    sets_df = literal_table(
        spark, [(["d", "x", None, "a", "d", "c"],), ([],)], "members array<string>"
    )
    result_df = sets_df.select(bitset("members", "abcd").alias("bits")).select(
        "bits", sort_array(enumerate_subsets("bits"))
    )
    assert dict(result_df.collect()) == {0b1101: [0, 1, 4, 5, 8, 9, 12, 13], 0: [0]}


def test_packed_set_spans_multiple_integers(spark):
    universe = [f"member {i}" for i in range(130)]
    member_indices = [0, 61, 62, 124, 129]
    members = [universe[i] for i in member_indices]
    packed = PackedSet("some", universe)
    df = literal_table(spark, [(members[::-1],)], "members array<string>").withColumns(
        packed.pack("members")
    )
    assert [
        i for i, bit in enumerate(df.selectExpr(*packed.tests()).first()) if bit
    ] == member_indices
    assert df.select(packed.unpack(universe)).first()[0] == members
