"""Personal data (PII) detection and masking by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and identifier keywords. Each
anchor triggers a small deterministic parser, which expands to the boundaries of the value and validates it. Text
without anchors needs no further scanning.
"""

import ipaddress
import re
from collections.abc import Callable, Iterable
from itertools import product
from string import ascii_letters, digits, hexdigits

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from launchodds.llm.batches import annotate, text_or_empty

Span = tuple[str, int, int]
# A parser takes the text, the anchor's start and end, and a cursor marking the end of the input it has already
# consumed. It returns the updated cursor and the spans that passed validation.
Parser = Callable[[str, int, int, int], tuple[int, list[Span]]]

# Basic kinds are detected by format alone. Extended kinds need context or are embedded in a longer run of digits.
BASIC_KINDS = ("email", "ip", "card", "phone")
EXTENDED_KINDS = (
    "spelled_email",
    "ipv6",
    "street",
    "embedded_card",
    "embedded_phone",
    "local_phone",
    "login",
    "iban",
    "account",
    "ssn",
    "secret",
)
KINDS = BASIC_KINDS + EXTENDED_KINDS

_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DIGITS = frozenset(digits)
_IPV6_CHARS = frozenset(hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z]{2,}+)++", re.IGNORECASE | re.ASCII
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_HEX_RUN = re.compile(r"[0-9A-Fa-f:]*+")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_CARD_IN_RUN = re.compile(
    r"(?<![0-9-])(?:[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9-])"
)
_PHONE_RUN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_IN_RUN = re.compile(r"\+(?:[0-9][ ().-]*+){8}[0-9](?:[.-]?[0-9])*+")
_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.,])[0-9]{1,5}[A-Za-z]? (?:(?:[A-Z][a-z]+|[0-9]{1,3}(?:st|nd|rd|th)) ){1,3}\Z"
)
_LOGIN = re.compile(r"[^\s/:@]{1,128}+:[^\s/@]{1,256}+(?=@)")
_LABEL = r"(?i:\.? ?(?:number|no\.?|#))?[\"']? {0,3}[:=#]? {0,3}"
_ADDRESS_LOOKBACK_CHARS = 80


def _expand_left(
    text: str, pos: int, min_pos: int, allowed_chars: frozenset[str]
) -> int:
    while pos > min_pos and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        not text[max(start - 1, 0) : start].isalnum()
        and not text[end : end + 1].isalnum()
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    number = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(number))
    )
    return 13 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    code = value.replace(" ", "")
    return (
        len(code) >= 15
        and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
    )


def _parse_email(
    text: str, start: int, end: int, cursor: int
) -> tuple[int, list[Span]]:
    local_start = _expand_left(text, start, cursor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        (domain.end(), [("email", local_start, domain.end())])
        if domain and local_start < start
        else (cursor, [])
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, cursor: int
) -> tuple[int, list[Span]]:
    local_end = start - text.endswith(" ", cursor, start)
    local_start = _expand_left(text, local_end, cursor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (domain.end(), [("spelled_email", local_start, domain.end())])
        if domain and local_start < local_end
        else (cursor, [])
    )


def _parse_ipv4(text: str, start: int, end: int, cursor: int) -> tuple[int, list[Span]]:
    if not (
        match := _DOTTED_QUAD.match(text, _expand_left(text, start, cursor, _DIGITS))
    ):
        return cursor, []
    is_valid = all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )
    return match.end(), [("ip", *match.span())] if is_valid else []


def _parse_ipv6(text: str, start: int, end: int, cursor: int) -> tuple[int, list[Span]]:
    ip_start = _expand_left(text, start, cursor, _IPV6_CHARS)
    ip_end = _HEX_RUN.match(text, end).end()
    if sum(map(bool, text[ip_start:ip_end].split(":"))) < 3 or not _has_word_boundaries(
        text, ip_start, ip_end
    ):
        return ip_end, []
    try:
        ipaddress.IPv6Address(text[ip_start:ip_end])
    except ValueError:
        return ip_end, []
    return ip_end, [("ipv6", ip_start, ip_end)]


def _parse_card(text: str, start: int, end: int, cursor: int) -> tuple[int, list[Span]]:
    run = _DIGIT_RUN.match(text, start)
    if len(run[0]) < 13:
        return run.end(), []
    if _is_card(run[0]):
        return run.end(), [("card", *run.span())]
    matches = _CARD_IN_RUN.finditer(run[0])
    return run.end(), [
        ("embedded_card", start + m.start(), start + m.end())
        for m in matches
        if _is_card(m[0])
    ]


def _parse_phone(
    text: str, start: int, end: int, cursor: int
) -> tuple[int, list[Span]]:
    if not (run := _PHONE_RUN.match(text, start)):
        return cursor, []
    if _is_phone(run[0]):
        return run.end(), [("phone", *run.span())]
    prefix = _PHONE_IN_RUN.match(text, start)
    return run.end(), (
        [("embedded_phone", *prefix.span())] if prefix and _is_phone(prefix[0]) else []
    )


def _parse_street(
    text: str, start: int, end: int, cursor: int
) -> tuple[int, list[Span]]:
    is_street_suffix = text[start].isupper() and _has_word_boundaries(text, start, end)
    prefix = is_street_suffix and _ADDRESS_PREFIX.search(
        text, max(cursor, start - _ADDRESS_LOOKBACK_CHARS), start
    )
    return (end, [("street", prefix.start(), end)]) if prefix else (cursor, [])


def _parse_login(
    text: str, start: int, end: int, cursor: int
) -> tuple[int, list[Span]]:
    login = _LOGIN.match(text, end)
    return (login.end(), [("login", *login.span())]) if login else (cursor, [])


def _make_keyword_parser(
    kind: str, value: str, is_valid: Callable[[str], bool] = bool, label: str = _LABEL
) -> Parser:
    """Build a parser for the value that follows a keyword such as "IBAN"."""
    pattern = re.compile(f"{label}({value})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, cursor: int) -> tuple[int, list[Span]]:
        match = _has_word_boundaries(text, start, end) and pattern.match(text, end)
        if not match:
            return cursor, []
        return match.end(), [(kind, *match.span(1))] if is_valid(match[1]) else []

    return parse


def _build_parsers() -> Iterable[tuple[Iterable[str], Parser]]:
    """Return ``(anchors, parser)`` pairs. All anchors are lowercase."""
    iban_pattern = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    ssn_pattern = r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
    local_phone_pattern = r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}"
    secret_parser = _make_keyword_parser(
        "secret",
        r"[A-Za-z0-9_+/=-]{8,}+(?:\.[A-Za-z0-9_-]{8,}+)*+",
        is_valid=lambda value: 0 < len(_extract_digits(value)) < len(value),
        label=r"[\"']? {0,3}[:=] {0,3}[\"']?",
    )
    return (
        (["@"], _parse_email),
        (["[at]", "(at)"], _parse_obfuscated_email),
        (map(".".join, product(digits, digits)), _parse_ipv4),
        ([":"], _parse_ipv6),
        (digits, _parse_card),
        ([f"+{digit}" for digit in digits], _parse_phone),
        (["street", "avenue", "road", "lane", "boulevard", "drive"], _parse_street),
        (["://"], _parse_login),
        (
            ["tel", "phone", "telephone", "mobile", "fax"],
            _make_keyword_parser("local_phone", local_phone_pattern),
        ),
        (["iban"], _make_keyword_parser("iban", iban_pattern, _is_iban)),
        (
            ["account", "acct", "routing"],
            _make_keyword_parser("account", r"[0-9](?:-?[0-9]){5,19}"),
        ),
        (["ssn", "social security"], _make_keyword_parser("ssn", ssn_pattern)),
        (
            [
                "token",
                "secret",
                "password",
                "passwd",
                "api_key",
                "api-key",
                "apikey",
                "access_key",
            ],
            secret_parser,
        ),
    )


class PiiScanner:
    """Scans texts for PII using an Aho-Corasick automaton built from all anchors."""

    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        for anchors, parser in _build_parsers():
            for anchor in anchors:
                self.automaton.add_word(anchor, (len(anchor), parser))
        self.automaton.make_automaton()

    def _scan(self, text: str, lowercase_text: str) -> list[Span]:
        spans, cursors = [], {}
        for last_idx, (length, parser) in self.automaton.iter(lowercase_text):
            start = last_idx + 1 - length
            cursor = cursors.get(parser, 0)
            if start >= cursor:
                cursors[parser], new_spans = parser(text, start, last_idx + 1, cursor)
                spans += new_spans
        return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans of each text, sorted by kind and then start offset."""
        return list(
            map(self._scan, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
        )

    def find(self, texts: pa.Array) -> list[list]:
        """Return the spans as a single output column."""
        return [self.spans(texts)]

    def mask(self, texts: pa.Array) -> list[list]:
        """Return the masked texts as a single output column, with null for texts without PII."""
        texts_with_spans = zip(texts, self.spans(texts), strict=True)
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace ``spans``, holding the ``kind``, ``start`` and ``end`` of each PII match in the full ``text``.

    Offsets are in code points, end exclusive. Spans are sorted in ``KINDS`` order and then by start. Matches of the
    same kind are leftmost and non-overlapping; different kinds may overlap. A candidate of a basic kind that fails
    validation (octets up to 255, Luhn checksum, 9 to 15 digits) is not retried as that kind. Null or empty texts have
    no spans. All rows and other columns are preserved, and no shuffle is required.
    """
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return annotate(docs, text_or_empty(), schema, lambda: PiiScanner().find)


def mask_personal_data(docs: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. If set, ``length_column`` is updated with the length
    of each masked text. Texts without PII (including nulls) and all other columns are unchanged.
    """
    masked = annotate(
        docs, text_or_empty(), "_masked string", lambda: PiiScanner().mask
    )
    if length_column:
        masked = masked.withColumn(
            length_column, coalesce(F.length("_masked"), length_column)
        )
    return masked.withColumn("text", coalesce("_masked", "text")).drop("_masked")
