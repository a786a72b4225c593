"""Parser for legacy ARC web archives, versions 1 and 2.

An archive starts with a ``filedesc://`` record whose block specifies the version. Each record has a header line
whose last field is the length of the content block that follows. Blocks are delimited only by that length, so they
may contain arbitrary bytes, including text that looks like a header.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

MAX_BLOCK_BYTES = 2**30

_MAX_LINE_BYTES = 2**20
_FILEDESC_PREFIX = b"filedesc://"
# Header patterns by version. Crawlers left spaces in URLs and content types, so matching is anchored on the date.
_HEADER_PREFIX_PATTERN = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>[0-9]{12}|[0-9]{14,17}) (?P<content_type>.*?)"
_HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX_PATTERN + rb" (?P<length>[0-9]{1,18})\r?\n"),
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN
        + rb" (?:[0-9]+|-) \S+ \S+ (?:[0-9]+|-) \S+ (?P<length>[0-9]{1,18})\r?\n"
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is the byte offset of its header line in the uncompressed archive."""

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    block: bytes

    @property
    def is_description(self) -> bool:
        """Whether this is the archive's leading ``filedesc://`` record."""
        return self.url.encode().startswith(_FILEDESC_PREFIX)


@dataclass(frozen=True)
class CorruptSegment:
    """An unreadable segment of an archive, starting at ``offset``."""

    offset: int
    reason: str


def _parse_header(
    line: bytes, version: bytes
) -> tuple[str, str, datetime, str, int] | None:
    if not (match := _HEADER_PATTERNS[version].fullmatch(line)):
        return None
    url, ip, timestamp, content_type, length = (
        field.decode("utf-8", "backslashreplace") for field in match.groups()
    )
    try:
        date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}")
    except ValueError:
        return None
    return (
        (url, ip, date, content_type, int(length))
        if int(length) <= MAX_BLOCK_BYTES
        else None
    )


def parse(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield the records and corrupt segments of one or more concatenated archives.

    After a malformed header, parsing resumes at the next valid header for the archive's version. Parsing stops on
    an unknown version, a truncated block or a decompression error.
    """
    version, position, is_resyncing = None, 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            offset, position = position, position + len(line)
            if not line.strip():
                continue
            if is_filedesc := line.startswith(_FILEDESC_PREFIX):
                header = _parse_header(line, b"2") or _parse_header(line, b"1")
            else:
                header = version and _parse_header(line, version)
            if not header:
                if not is_resyncing:
                    yield CorruptSegment(
                        offset, "malformed header" if version else "no version block"
                    )
                is_resyncing = True
                continue
            *fields, length = header
            block, is_resyncing = stream.read(length), False
            if len(block) < length:
                yield CorruptSegment(offset, "block cut off")
                return
            position += length
            if (
                is_filedesc
                and (version := block.partition(b" ")[0]) not in _HEADER_PATTERNS
            ):
                yield CorruptSegment(offset, "unknown version")
                return
            yield ArcRecord(offset, *fields, block)
    except (BadGzipFile, EOFError, zlib.error):
        yield CorruptSegment(position, "broken compression")
