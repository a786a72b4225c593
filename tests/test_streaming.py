"""Check that streaming jobs process records exactly once across stops and restarts."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from launchodds.catalog.ingest import ingest
from launchodds.catalog.labels import label
from launchodds.errors import ChangedInputError
from launchodds.sources.batches import BatchTable
from launchodds.sources.deliveries import watch_files
from launchodds.sources.tables import read_table
from launchodds.streaming import base, jobs
from launchodds.streaming.base import watch_table
from launchodds.streaming.crawls import LabelChanges
from launchodds.streaming.files import FileLabelling
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    write_parquet_file,
    write_tables,
)


def inject_failure_after_write(monkeypatch, table):
    """Make the job fail in its second micro-batch, right after ``table`` is written."""
    original_write = BatchTable.write

    def write_then_fail(self, batch, rows):
        written_df = original_write(self, batch, rows)
        if batch == 1 and self.folder.endswith(f"/{table}"):
            raise RuntimeError("a made-up outage")
        return written_df

    monkeypatch.setattr(BatchTable, "write", write_then_fail)


def fail_and_resume(job, spark, data_dir, output_dir, table):
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        inject_failure_after_write(monkeypatch, table)
        job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_label_changes", "crawls"),
        ("stream_genre_rates", "versions"),
        ("stream_request_scoring", "daily"),
        ("stream_question_topics", "sessions"),
    ],
)
def test_recovers_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 2)
    result_df = fail_and_resume(
        getattr(jobs, name), spark, awkward_dir, tmp_path, table
    )
    assert_same_rows(result_df, run_reference_sql(name, awkward_dir))
    assert BatchTable(spark, tmp_path / table).batches()[-3:] == [0, 1, 2]


def test_streaming_ingest_matches_batch_ingest(spark, medium_dir, tmp_path):
    log_df = fail_and_resume(
        jobs.stream_file_labelling, spark, medium_dir, tmp_path, "games"
    )
    files_df = read_table(spark, medium_dir, "catalog_files")
    delivery = ingest(files_df)
    assert_same_rows(
        BatchTable(spark, tmp_path / "games").read(), label(delivery.loaded)
    )
    assert_same_rows(
        BatchTable(spark, tmp_path / "quarantine").read(), delivery.quarantined
    )

    loaded, quarantined, refused = (
        df.toArrow().to_pandas()
        for df in (label(delivery.loaded), delivery.quarantined, delivery.refused)
    )
    expected = [
        {
            "file_name": name,
            "status": "refused" if name in set(refused.file_name) else "loaded",
            "loaded": int((loaded.file_name == name).sum()),
            "quarantined": int((quarantined.file_name == name).sum()),
            "successes": int(loaded.success[loaded.file_name == name].sum()),
        }
        for (name,) in files_df.select("file_name").collect()
    ]
    assert_same_rows(log_df, expected)


def test_running_query_logs_files_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = FileLabelling(spark, tmp_path)
    query = job.start(
        watch_files(spark, str(landing_dir)), processingTime="100 milliseconds"
    )
    try:
        for name, body in {
            "a.csv": "appid,positive,negative\n1,99,0\nx,1,1\n",
            "empty.csv": "",
        }.items():
            (tmp_path / name).write_text(body)
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(job.read().collect()) == [
        ("a.csv", "loaded", 1, 1, 1),
        ("empty.csv", "refused", 0, 0, 0),
    ]


def test_late_arriving_crawl_is_merged_in_event_time_order(spark, tmp_path):
    def process_batch(batch_id, *updates):
        rows = [
            {
                "update_id": day,
                "appid": 1,
                "crawled_at": datetime(2025, 3, day),
                "listed": True,
                "positive": positive,
            }
            for day, positive in updates
        ]
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_id}.parquet", "game_updates", rows
        )
        stream = watch_table(spark, tmp_path / "inbox", "game_updates", 1)
        return LabelChanges(spark, tmp_path).catch_up(stream).drop("appid").first()

    (tmp_path / "inbox").mkdir()
    assert process_batch(0, (1, 99), (5, 99)) == (2, 1, 1, 0, 0)
    assert process_batch(1, (9, 0)) == (3, 1, 0, 0, 1)
    assert process_batch(2, (3, 0), (9, 0)) == (4, 1, 0, 1, 2)


def test_files_are_discovered_after_file_source_log_compaction(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    config_key = "spark.sql.streaming.fileSource.log.compactInterval"
    landing_dir.mkdir()
    names = ["first.csv", "a+b c.csv", "é.csv"]
    job = FileLabelling(spark, tmp_path)
    spark.conf.set(config_key, "2")
    try:
        for name in names:
            (landing_dir / name).write_text("")
            job.catch_up(watch_files(spark, str(landing_dir)))
    finally:
        spark.conf.unset(config_key)
    assert sorted(row.file_name for row in job.read().collect()) == sorted(names)


def crawls(count):
    crawl = {"crawled_at": datetime(2025, 3, 1), "listed": True}
    return [{**crawl, "update_id": i, "appid": i} for i in range(count)]


def test_resume_raises_on_changed_input(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", game_updates=crawls(2))
    assert (
        jobs.stream_label_changes(spark, data_dir, tmp_path / "out", batches=1).count()
        == 2
    )
    with pytest.raises(ChangedInputError, match="another game_updates"):
        jobs.stream_label_changes(
            spark,
            write_tables(tmp_path / "in", game_updates=crawls(5)),
            tmp_path / "out",
        )


def test_restart_processes_files_listed_just_before_stop(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = FileLabelling(spark, tmp_path / "stopped")
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text("")
    FileLabelling(spark, tmp_path / "whole").catch_up(
        watch_files(spark, str(landing_dir))
    )
    # Simulate the checkpoint of a job that listed the first file but stopped before planning a micro-batch.
    shutil.copytree(
        tmp_path / "whole/checkpoint/sources", tmp_path / "stopped/checkpoint/sources"
    )
    (landing_dir / "second.csv").write_text("")
    log_df = job.catch_up(watch_files(spark, str(landing_dir)))
    assert sorted(row.file_name for row in log_df.collect()) == [
        "first.csv",
        "second.csv",
    ]
