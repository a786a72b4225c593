"""Tests for ARC to WARC conversion. The archives are synthetic, and some are deliberately corrupt."""

import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from launchodds.llm import arc, warc
from launchodds.llm.jobs import convert_archives
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_by_key, collect_records

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
ADVERSARIAL_PAYLOAD = b"\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 5\n\xff\x00\r\n\r\nWARC/1.1\r\n"
ARCHIVES_SCHEMA = "path string, content binary"


def build_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 d41d8cd9 - 0 made-up.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_archive(version: int, *records: bytes) -> bytes:
    version_block = build_record(
        version,
        f"filedesc://v{version}.arc",
        b"%d 0 tests\nURL\n" % version,
        kind="text/plain",
    )
    return version_block + b"".join(records)


def parse_archive(content: bytes) -> list:
    return list(arc.parse(io.BytesIO(content)))


@pytest.mark.parametrize("version", [1, 2])
def test_splits_blocks_by_declared_length(version):
    first_record = build_record(
        version,
        "http://a.example/two words",
        ADVERSARIAL_PAYLOAD,
        "199611041421",
        "text/html; charset=x",
    )
    content = build_archive(
        version, first_record, build_record(version, "dns:a.example", b"")
    )
    version_block, page_record, empty_record = parse_archive(content)
    assert version_block.is_description and (empty_record.url, empty_record.block) == (
        "dns:a.example",
        b"",
    )
    date = datetime(1996, 11, 4, 14, 21)
    offset = content.index(first_record)
    assert page_record == arc.ArcRecord(
        offset,
        "http://a.example/two words",
        "192.0.2.1",
        date,
        "text/html; charset=x",
        ADVERSARIAL_PAYLOAD,
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            build_archive(
                2,
                build_record(1, "http://a/", b"x"),
                build_record(2, "http://b/", b"y"),
            ),
            ["malformed header", "http://b/"],
        ),
        (
            build_archive(1, build_record(1, "http://a/", b"x", date="19960230000000")),
            ["malformed header"],
        ),
        (
            build_archive(1, build_record(1, "http://a/", b"long block"))[:-5],
            ["block cut off"],
        ),
        (
            build_archive(1) + build_archive(2, build_record(2, "http://b/", b"y")),
            ["http://b/"],
        ),
        (build_archive(3), ["unknown version"]),
        (build_record(1, "http://a/", b"x"), ["no version block"]),
    ],
)
def test_reports_corrupt_segments(content, expected):
    actual = [
        item.reason if isinstance(item, arc.CorruptSegment) else item.url
        for item in parse_archive(content)
    ]
    assert [item for item in actual if not item.startswith("filedesc")] == expected


def test_conversion_round_trip(spark, tmp_path):
    large_payload = bytes(range(256)) * 20_000
    source_dir = tmp_path / "old crawls"
    source_dir.mkdir()
    (source_dir / "one.arc").write_bytes(
        build_archive(
            1,
            build_record(
                1,
                "http://late.example/a b",
                HTTP_HEADER + ADVERSARIAL_PAYLOAD,
                "20010203040506",
            ),
            build_record(1, "ftp://f/", large_payload),
        )
    )
    members = [
        build_archive(2),
        build_record(2, "http://early.example/", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        build_record(2, "http://empty.example/", HTTP_HEADER),
    ]
    (source_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    manifest_df = convert_archives(spark, str(source_dir), str(tmp_path / "out"))
    records_df = warc.resolve_revisits(warc.read_warc(manifest_df), "payload")
    actual = collect_by_key(
        "url", records_df.withColumn("by", warc.http_header("server"))
    )

    early = actual["http://early.example/"]
    late = actual["http://late.example/a%20b"]
    assert (early["record_type"], early["date"], early["payload"]) == (
        "response",
        "1996-11-04T14:21:03Z",
        ADVERSARIAL_PAYLOAD,
    )
    assert (late["record_type"], late["payload"], late["http_head"], late["by"]) == (
        "revisit",
        b"",
        HTTP_HEADER,
        "made-up",
    )
    assert (late["refers_to"], late["original"]) == (
        early["record_id"],
        {"payload": ADVERSARIAL_PAYLOAD},
    )
    assert late["payload_digest"] == early["payload_digest"]
    assert (
        actual["http://empty.example/"]["payload_digest"]
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )
    assert (actual["ftp://f/"]["record_type"], actual["ftp://f/"]["payload"]) == (
        "resource",
        large_payload,
    )
    assert actual["filedesc://v2.arc"]["record_type"] == "metadata"
    assert (
        len({row["record_id"] for row in actual.values()})
        == sum(row["records"] for row in collect_records(manifest_df))
        == 6
    )
    for path in Path(tmp_path, "out", "warc").glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_deduplicates_skewed_payload_and_handles_invalid_archives(
    spark, tmp_path, as_if_large
):
    content = build_archive(
        1, *[build_record(1, f"http://{i}.example/", HTTP_HEADER) for i in range(100)]
    )
    rows = [
        ("a", content),
        (None, content),
        ("null", None),
        ("empty", b""),
        ("cut", gzip.compress(build_archive(1))[:-9]),
    ]
    archives_df = with_conflicting_columns(
        create_df(spark, rows, ARCHIVES_SCHEMA), "payload", "offset"
    )
    type_counts_df = (
        warc.read_warc(warc.convert_arc_to_warc(archives_df, str(tmp_path)))
        .groupBy("record_type")
        .count()
    )
    assert collect_by_key(
        "record_type", type_counts_df.where("record_type != 'metadata'"), "count"
    ) == {"response": 1, "revisit": 199}
    assert collect_by_key(
        "path", spark.read.parquet(str(tmp_path / "damage.parquet")), "damage"
    ) == {"cut": "broken compression"}


def test_handles_duplicate_paths_and_empty_input(spark, tmp_path):
    source_path = tmp_path / "one.arc"
    source_path.write_bytes(build_archive(1))
    duplicate_paths_df = create_df(
        spark, [(source_path.as_uri(),)] * 2 + [(None,)], "path string"
    )
    assert (
        warc.read_warc(
            warc.convert_arc_to_warc(duplicate_paths_df, str(tmp_path / "once"))
        ).count()
        == 1
    )
    assert (
        warc.read_warc(
            warc.convert_arc_to_warc(
                create_df(spark, [], ARCHIVES_SCHEMA), str(tmp_path / "none")
            )
        ).count()
        == 0
    )


def test_read_raises_on_block_digest_mismatch(spark):
    content = f"WARC/1.1\r\nWARC-Block-Digest: {warc.digest(b'ab')}\r\nContent-Length: 2\r\n\r\nba\r\n\r\n".encode()
    with pytest.raises(PythonException, match="differs from its digest"):
        warc.read_warc(
            create_df(spark, [("bad.warc", content)], ARCHIVES_SCHEMA)
        ).collect()
