"""Check that physical plans scale to large tables."""

import re

import pytest
from launchodds.features.table import engineer_features
from launchodds.sources.tables import read_games


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def whole_plans(spark):
    """Prevent Spark from truncating long field lists in plan strings."""
    config_keys = (
        "spark.sql.debug.maxToStringFields",
        "spark.sql.maxMetadataStringLength",
    )
    for config_key in config_keys:
        spark.conf.set(config_key, "10000")
    yield
    for config_key in config_keys:
        spark.conf.unset(config_key)


def test_feature_table_uses_two_shuffles_and_parses_each_column_once(
    spark, awkward_dir, as_if_large, whole_plans
):
    plan = get_executed_plan(engineer_features(read_games(spark, awkward_dir)).wide())
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", plan) == [
        ("publisher", "_slice"),
        ("developer", "_slice"),
    ]
    assert plan.count("Contains(tags#") == plan.count("Contains(genres#") == 1
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|Python|detailed_description", plan
    )


def test_unpacking_flags_does_not_reparse_per_flag(spark, awkward_dir, whole_plans):
    plan = get_executed_plan(
        engineer_features(read_games(spark, awkward_dir), []).rows.select("flags")
    )
    assert plan.count("bit_get(lambda ") == plan.count("bit_get(") == 3
