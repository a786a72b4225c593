"""Tests for catalog ingestion, labelling, audits and upserts."""

import csv
import io
import logging
import re
import tracemalloc
from datetime import datetime

import pytest
from launchodds.catalog.ingest import ingest
from launchodds.catalog.labels import label, compare_success_definitions
from launchodds.catalog.upsert import CatalogStore
from launchodds.errors import MissingColumnError
from launchodds.sources import schemas
from launchodds.sources.tables import read_table
from tests.support import collect_by_key, games, collect_records, table

_TYPE_PARSERS = {
    "bigint": (r"-?\d+", int),
    "double": (r"-?\d+(\.\d+)?", float),
    "boolean": ("True|False", "True".__eq__),
}


def try_cast(text, data_type):
    pattern, convert = _TYPE_PARSERS.get(data_type, (r"(?s).+", str))
    return convert(text) if re.fullmatch(pattern, text) else None


def reference_load(files):
    records = []
    for file in files:
        header, *rows = [
            row
            for row in csv.reader(io.StringIO(file["body"] or "-", newline=""))
            if row
        ]
        for row in rows if {"appid", "positive", "negative"} <= set(header) else []:
            fields = dict(zip(header, row, strict=False))
            record = {
                name: try_cast(fields.get(name, ""), data_type)
                for name, data_type in schemas.GAMES.items()
            }
            if len(row) == len(header) and record["appid"] is not None:
                records.append({"file_name": file["file_name"], **record})
    return records


def test_ingest_rejects_bad_files_and_quarantines_bad_records(spark):
    # Synthetic input files, deliberately malformed.
    file_contents = {
        "swapped": '\ufeffnegative,name,appid,positive\r\n\r\n1," a\r\n""b"" \\",7,many\r\n2,,7,\r\n',
        "bad records": f"appid,positive,negative\n1,2\n1,2,3,4\napp-1,2,3\n,2,3\n{2**63},2,3\n-5,2,3",
        "header alone": "appid,positive,negative",
        "no counts": "appid,name\n1,x\n",
        "blank": "\n\n",
        "null": None,
    }
    result = ingest(
        table(
            spark,
            "catalog_files",
            [{"file_name": name, "body": body} for name, body in file_contents.items()],
        )
    )
    assert collect_by_key("file_name", result.refused, "reason") == {
        "no counts": "the header lacks positive, negative",
        "blank": "the file is empty",
        "null": "the file is empty",
    }
    assert collect_by_key("record_no", result.quarantined, "reason") == {
        1: "2 fields instead of 3",
        2: "4 fields instead of 3",
        **dict.fromkeys([3, 4, 5], "appid is no 64-bit integer"),
    }
    loaded_rows = result.loaded.select(
        "negative", "appid", "name", "positive", "price"
    ).collect()
    assert sorted(loaded_rows) == [
        (1, 7, ' a\r\n"b" \\', None, None),
        (2, 7, None, None, None),
        (3, -5, None, 2, None),
    ]


def test_success_label_boundary_cases(spark):
    expected = {
        (40, 10): 1,
        (40, 9): 0,
        (39, 11): 0,
        (50, None): 1,
        (None, 60): 0,
        (0, 0): 0,
        (None, None): 0,
    }
    labelled_df = label(
        games(
            spark,
            *[
                {"positive": p, "negative": n, "num_reviews_total": 999}
                for p, n in expected
            ],
        )
    )
    assert {
        (row.positive, row.negative): row.success for row in labelled_df.collect()
    } == expected


def test_label_raises_on_missing_review_count_column(spark):
    with pytest.raises(MissingColumnError, match="negative"):
        label(games(spark, {}).drop("negative"))


def test_success_definitions_with_no_reviewed_games(spark):
    definitions = collect_by_key(
        "option", compare_success_definitions(games(spark, {"positive": 0}))
    )
    assert [row["successful_games"] for row in definitions.values()] == [0, 0, 0]
    assert definitions["option_3_relative"]["min_ratio"] is None


def make_crawl_update(update_id, appid, day, listed=True, **values):
    return {
        "update_id": update_id,
        "appid": appid,
        "crawled_at": datetime(2025, 3, day),
        "listed": listed,
        **values,
    }


def test_merge_is_idempotent_and_order_independent_across_compactions(spark, tmp_path):
    store = CatalogStore(spark, tmp_path)
    store.create(
        games(spark, *[{"name": "old", "website": "kept", "positive": 90}] * 4)
    )
    first_batch = [
        make_crawl_update(10, 1, 20, name="new"),
        make_crawl_update(11, 2, 20, listed=False),
        make_crawl_update(12, 3, 20, listed=False),
    ]
    late_batch = [
        make_crawl_update(20, 1, 15, name="late"),
        make_crawl_update(21, 2, 15, name="late"),
        make_crawl_update(9, 1, 20, name="tied"),
    ]
    newest_batch = [
        make_crawl_update(30, 3, 25, name="back", positive=60),
        make_crawl_update(31, 5, 25, name="added"),
    ]
    for batch in (first_batch, late_batch, newest_batch, first_batch):
        store.merge(table(spark, "game_updates", batch))
        if batch is not newest_batch:
            store.compact()
    assert sorted(
        store.read()
        .select("appid", "name", "website", "success", "update_id")
        .collect()
    ) == [
        (1, "new", "kept", 0, 10),
        (3, "back", "kept", 1, 30),
        (4, "old", "kept", 1, None),
        (5, "added", None, 0, 31),
    ]


def test_read_ignores_uncommitted_merge(spark, tmp_path):
    store = CatalogStore(spark, tmp_path)
    store.create(games(spark, {"name": "old"}))
    store.merge(
        table(spark, "game_updates", [make_crawl_update(1, 1, 20, name="half written")])
    )
    (tmp_path / "crawls" / "batch=0" / "_SUCCESS").unlink()
    assert collect_by_key("appid", store.read(), "name") == {1: "old"}
