"""Tests for input readers, output writers and batch tables."""

from pathlib import Path

import pytest

from launchodds.errors import UnmanagedOutputError, MissingInputError
from launchodds.operators.small import literal_table
from launchodds.sources import deliveries, scratch, storage
from launchodds.sources.batches import BatchTable
from launchodds.sources.output import Output
from launchodds.sources.tables import read_games
from tests.support import assert_same_rows, collect_by_key, games, table, write_tables


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="table games is missing"):
        read_games(spark, str(tmp_path))


def test_nan_is_read_as_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        games=[{"appid": 1, "price": float("nan")}, {"appid": 2, "price": 2.5}],
    )
    assert collect_by_key("appid", read_games(spark, data_dir), "price") == {
        1: None,
        2: 2.5,
    }


def test_catalog_round_trips_through_csv(spark, tmp_path):
    names = [None, "", " padded ", 'a "quote", a comma']
    names += ["line\nbreak", "cr\r\nlf", "lone\rcr", "\\", '\\"', "#", '""', "🎲"]
    games_df = games(
        spark,
        *[
            {"name": name, "price": 1.2e7, "mac": False, "positive": -3}
            for name in names
        ],
    )
    Output(spark, tmp_path).csv("games", games_df.repartition(3))
    assert_same_rows(read_games(spark, str(tmp_path)), games_df)


def test_second_write_overwrites_output(spark, tmp_path):
    output = Output(spark, tmp_path)
    for size in (5, 2):
        written_df = output.parquet("numbers", spark.range(size))
        output.summary("few", spark.range(size))
    assert written_df.count() == 2
    assert (tmp_path / "few.csv").read_text() == "id\n0\n1\n"


def test_report_sanitizes_pipes_and_newlines_in_markdown_tables(spark, tmp_path):
    df = literal_table(
        spark, [("a|b\nc", 0.123456789), (None, None)], "name string, share double"
    )
    Output(spark, tmp_path).report("Title", {"Table": df, "Note": "Plain text."})
    assert (tmp_path / "report.md").read_text() == (
        "# Title\n\n## Table\n\n| name | share |\n| --- | --- |\n| a\\|b c | 0.123457 |\n|  |  |\n\n"
        "## Note\n\nPlain text.\n"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    scratch_dir = scratch.shared_folder(spark)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir is None or scratch_dir.startswith(
        storage.qualify_path(spark, checkpoint_dir)
    )
    existing_entries = set(storage.children(spark, scratch_dir))
    materialized_df = scratch.materialize(spark.range(3))
    assert (
        set(storage.children(spark, scratch_dir)) - existing_entries
        and materialized_df.count() == 3
    )


def test_arbitrary_file_names_stay_in_landing_dir_and_round_trip(spark, tmp_path):
    names = ["plain.csv", "../up.csv", "_hidden", ".", "", "a b+c%20:*.csv", "ü.csv.gz"]
    bodies = {name: f"body of\r\n{name}" for name in names} | {
        "empty.csv": "",
        "_null +.csv": None,
    }
    files_df = table(
        spark,
        "catalog_files",
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    deliveries.land_files(files_df, str(tmp_path / "landing"))
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    actual = {}
    paths = collect_by_key(
        "path", deliveries.list_files(spark, str(tmp_path / "landing"))
    )
    for name, handle in map(deliveries.open_delivery, paths):
        with handle:
            actual[name] = handle.read()
    assert actual == {name: body or "" for name, body in bodies.items()}


def test_batch_writes_are_idempotent_and_reads_skip_incomplete_batches(spark, tmp_path):
    batch_table = BatchTable(spark, tmp_path, "id bigint")
    assert batch_table.read().count() == 0
    batch_table.write(0, spark.range(3))
    batch_table.write(0, spark.range(100))
    batch_table.write(1, spark.range(50))
    Path(tmp_path, "batch=1", "_SUCCESS").unlink()
    assert batch_table.batches() == [0] and batch_table.read().count() == 3
    batch_table.append(spark.range(4))
    assert (
        batch_table.batches() == [0, 1]
        and batch_table.read().count() == 7
        and batch_table.last().count() == 4
    )


@pytest.mark.parametrize("compact_after", [None, 2, 10])
def test_read_returns_latest_row_per_key(spark, tmp_path, compact_after):
    batch_table = BatchTable(spark, tmp_path, key="id")
    for batch_id, rows in {
        -1: [(1, "a"), (2, "a")],
        2: [(2, "b"), (3, "b")],
        10: [(3, "c")],
    }.items():
        batch_table.write(
            batch_id, literal_table(spark, rows, "id int, version string")
        )
        if batch_id == compact_after:
            batch_table.compact()
    assert collect_by_key("id", batch_table.read(), "version") == {
        1: "a",
        2: "b",
        3: "c",
    }
    assert collect_by_key(
        "id", batch_table.read(before=10, among=spark.range(3, 9)), "version"
    ) == {3: "b"}


def test_output_does_not_overwrite_unmanaged_files(spark, tmp_path):
    write_tables(tmp_path, games=[{"appid": 1}])
    with pytest.raises(UnmanagedOutputError, match="games.parquet"):
        Output(spark, tmp_path).parquet("games", spark.range(3))
    assert read_games(spark, str(tmp_path)).count() == 1


@pytest.mark.parametrize("compacted", [False, True])
def test_key_lookup_prunes_buckets(spark, tmp_path, compacted):
    batch_table = BatchTable(spark, tmp_path, "id bigint, version int", key="id")
    for version in range(2):
        batch_table.write(
            version, spark.range(1000).selectExpr("id", f"{version} AS version")
        )
    if compacted:
        batch_table.compact()
    [(target_bucket,)] = (
        batch_table.rows_of([0]).where("id = 7").select("bucket").collect()
    )
    # Corrupt the files in all other buckets so that the read fails if it opens them.
    other_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != f"bucket={target_bucket}"
    ]
    for path in other_files:
        path.write_bytes(b"damaged")
    assert len(other_files) >= 30 and batch_table.read(
        among=spark.range(7, 8)
    ).collect() == [(7, 1)]
