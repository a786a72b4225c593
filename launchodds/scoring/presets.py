"""Infer the scoring form's presets from the request log.

Users change few of a preset's fields, so each field's preset value is inferred as the mode across its requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    grouping,
    lit,
)

from launchodds.operators.joins import LookupTable
from launchodds.scoring.model import Model
from launchodds.scoring.requests import FORM_FIELDS, score


def preset_requests(requests: DataFrame) -> DataFrame:
    """Build one request per ``preset`` for scoring or explanation, using each field's mode over deduplicated requests.

    Null counts as a value. Ties are broken by the smallest value, with nulls last.
    """
    grouping_sets = [["preset", field] for field in FORM_FIELDS]
    grouped_field_no = array_position(
        array(*map(grouping, FORM_FIELDS)), lit(0).cast("byte")
    )
    counts = (
        requests.where("preset IS NOT NULL")
        .groupingSets(grouping_sets, "preset", *FORM_FIELDS)
        .agg(count("*").alias("requests"), grouped_field_no.alias("field_no"))
    )
    modes = [
        expr(
            f"min((-requests, isnull({field}), {field})) FILTER (WHERE field_no = {field_no})"
        )[field].alias(field)
        for field_no, field in enumerate(FORM_FIELDS, start=1)
    ]
    return counts.groupBy("preset").agg(*modes)


def preset_outcomes(requests: DataFrame, model: Model) -> DataFrame:
    """Compare each preset's baseline score with the scores of the user requests based on it."""
    preset_scores = score(preset_requests(requests), model).selectExpr(
        "preset", "probability AS preset_probability", "band AS preset_band"
    )
    scored_requests = score(
        LookupTable(preset_scores, ["preset"]).join_to(requests, ["request_id"]), model
    )
    return scored_requests.groupBy(*preset_scores.columns).agg(
        count("*").alias("requests"),
        avg("probability").alias("mean_probability"),
        count_if(col("probability") > col("preset_probability")).alias("improved"),
        count_if(col("band") != col("preset_band")).alias("changed_band"),
    )
