"""Compare generic operators with brute-force results on skewed tables, where one key has at least a third of the rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat

from launchodds.errors import TooLargeError
from launchodds.operators import running
from launchodds.operators.joins import LookupTable
from launchodds.operators.quantiles import quantiles
from launchodds.operators.running import SLICE, Slices, running_totals
from launchodds.operators.sampling import exact_sample, random_split
from launchodds.operators.small import collect_small, literal_table, materialize_small
from launchodds.operators.substrings import SubstringIndex
from launchodds.sources.scratch import materialize
from tests.support import assert_same_rows, collect_by_key, collect_records


@pytest.fixture(scope="module")
def events():
    """Skewed events: half of the rows share one hot key, and most of those fall on the same day."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + ["warm"] * 100 + [f"cold {i}" for i in range(200)]
    return [
        (
            rng.choice(keys),
            rng.choice([5, 5, 5, rng.randint(0, 9)]),
            i,
            rng.randint(0, 9),
        )
        for i in range(6000)
    ]


def create_events_df(spark, events):
    return literal_table(spark, events, "key string, day int, id bigint, amount int")


@pytest.mark.parametrize("fan_out", [64, 3])
def test_running_totals_are_exact_across_slices(
    spark, as_if_large, monkeypatch, events, fan_out
):
    monkeypatch.setattr(running, "_FAN_OUT", fan_out)
    preceding_sums = {"rank": lit(1), "earlier": col("amount")}
    group_totals = {"size": lit(1)}
    result_df = running_totals(
        create_events_df(spark, events),
        ["key"],
        [col("day"), col("id")],
        preceding_sums,
        group_totals,
    )

    sizes = Counter(event[0] for event in events)
    ranks = Counter()
    sums = Counter()
    expected = []
    for key, _, event_id, amount in sorted(events):
        expected.append(
            {
                "id": event_id,
                "rank": ranks[key],
                "earlier": sums[key],
                "size": sizes[key],
            }
        )
        ranks[key] += 1
        sums[key] += amount
    assert_same_rows(result_df.select("id", "rank", "earlier", "size"), expected)


def test_hot_key_slices_are_smaller_than_a_shuffle_partition(
    spark, as_if_large, events
):
    events_df = create_events_df(spark, events)
    sliced_df = Slices(events_df, ["key"], [col("day"), col("id")]).assign(events_df)
    slice_counts = collect_records(sliced_df.groupBy("key", SLICE).count())
    assert max(row["count"] for row in slice_counts) < len(events) / 8
    assert all(row[SLICE] == 0 for row in slice_counts if row["key"].startswith("cold"))


def test_quantiles_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.normal(size=3001),
        "tied": rng.integers(0, 3, 2000),
        "pair": [1, 2],
        "single": [7],
    }
    rows = [
        (name, float(value)) for name, group in groups.items() for value in group
    ] + [("empty", None)]
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    expected = [
        {
            "name": name,
            **{
                key: float(np.quantile(group, probability))
                for key, probability in probabilities.items()
            },
        }
        for name, group in groups.items()
    ]
    assert_same_rows(
        quantiles(
            literal_table(spark, rows, "name string, value double"),
            ["name"],
            probabilities,
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, events, how):
    events_df = create_events_df(spark, events)
    lookup_df = literal_table(
        spark,
        [("hot", 1), ("hot", 2), ("cold 7", 3), ("absent", 4)],
        "key string, extra int",
    )
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(
        lookup.join_to(events_df, ["id"], how), events_df.join(lookup_df, "key", how)
    )


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    assert LookupTable(spark.range(100_000), ["id"]).is_small
    assert LookupTable(spark.range(0), ["id"]).is_small
    assert not LookupTable(
        spark.range(40).withColumn("text", repeat(lit("x"), 2**20)), ["id"]
    ).is_small


def test_oversized_tables_raise_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), 5)) == 5
    with pytest.raises(TooLargeError):
        collect_small(spark.range(6), 5)
    with pytest.raises(TooLargeError):
        materialize_small(spark.range(10**6))


@pytest.mark.parametrize("large", [False, True])
def test_best_containing_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(6)
    texts = sorted(
        {"".join(rng.choices("ab🎲", k=rng.randint(0, 14))) for _ in range(200)}
    )
    phrases = ["".join(rng.choices("ab🎲", k=rng.randint(2, 9))) for _ in range(400)]
    index = SubstringIndex.of(
        literal_table(
            spark, zip(texts, range(999), strict=False), "text string, rank int"
        ),
        4,
    )
    matching_ranks = {
        p: [
            rank
            for rank, text in enumerate(texts)
            if p in (text if len(p) >= 4 else [text])
        ]
        for p in phrases
    }
    for index_variant in (index, index.stored()):
        result_df = index_variant.best_containing(
            literal_table(spark, zip(phrases), "phrase string")
        )
        assert collect_by_key("phrase", result_df, "rank") == {
            phrase: ranks[0] for phrase, ranks in matching_ranks.items() if ranks
        }


@pytest.fixture(scope="module")
def clouds(spark):
    """Three groups of vectors, as arrays and as a DataFrame. A third of the first group are duplicates of one vector."""
    rng = np.random.default_rng(7)
    random_points = rng.normal(size=(4000, 12)) * [
        30,
        10,
        3,
        3,
        1,
        1,
        1,
        0.3,
        0.3,
        0.3,
        0.3,
        0,
    ]
    duplicates = np.repeat(random_points[:1], 2000, axis=0)
    groups = [
        np.vstack([random_points, duplicates]),
        rng.normal(size=(3, 12)),
        np.zeros((1, 12)),
    ]
    rows = [
        (group, i, vector)
        for group, points in enumerate(groups)
        for i, vector in enumerate(points.tolist())
    ]
    return groups, materialize(
        literal_table(spark, rows, "group int, id bigint, vector array<double>")
    )


def test_exact_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000)
    sampled_ids = set(collect_by_key("id", exact_sample(df, "id", 5000, seed=42)))
    assert len(sampled_ids) == 5000
    assert sum(row_id < 50_000 for row_id in sampled_ids) == pytest.approx(
        2500, abs=150
    )
    assert (
        set(collect_by_key("id", exact_sample(df.repartition(3), "id", 5000, seed=42)))
        == sampled_ids
    )
    assert (
        set(collect_by_key("id", exact_sample(df, "id", 5000, seed=43))) != sampled_ids
    )
    assert exact_sample(spark.range(30), "id", 5000, seed=42).count() == 30


def test_random_split_assigns_each_row_exactly_once(spark):
    splits = [
        list(collect_by_key("id", split_df))
        for split_df in random_split(spark.range(300), "id", 3)
    ]
    assert all(splits) and sorted(sum(splits, [])) == list(range(300))
