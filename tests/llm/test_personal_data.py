"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from launchodds.llm.personal_data import (
    BASIC_KINDS,
    PiiScanner,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records

CARD_NUMBER = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return (
            13 <= len(digits) <= 19
            and sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_regex_matches(text: str) -> list[tuple[str, int, int]]:
    """Scan the full text with each pattern and return (kind, start, end) for every valid match."""
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_anchor_scan_matches_full_regex_scan():
    fragments = [*"@@..  -+()_a:é😀İ٣\n", "1", "0", "25", "256", "007", "10.1."]
    fragments += [CARD_NUMBER, "4111 1111", "+1 (555) ", "b.org", "x@y"]
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(20_000)
    ]
    expected = list(map(find_regex_matches, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(BASIC_KINDS)
    assert [
        [s for s in spans if s[0] in BASIC_KINDS]
        for spans in PiiScanner().spans(pa.array(texts))
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to jo.doe [at] example [dot] org today",
            [("spelled_email", "jo.doe [at] example [dot] org")],
        ),
        (
            "host 2001:db8::8a2e:370:7334, at 12:30:45 std::abc",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
        (
            "Meet at 221B Old Example Street, 3 blocks down the street",
            [("street", "221B Old Example Street")],
        ),
        (f"{CARD_NUMBER} {CARD_NUMBER}", [("embedded_card", CARD_NUMBER)] * 2),
        (
            "+1 (555) 555-0100 198.51.100.17",
            [("ip", "198.51.100.17"), ("embedded_phone", "+1 (555) 555-0100")],
        ),
        ("Tel: (555) 555-0100, hotel 5555550100", [("local_phone", "(555) 555-0100")]),
        (
            "ftp://jo:made-up@intranet/x and http://example.org:80/",
            [("login", "jo:made-up")],
        ),
        (
            "IBAN GB82 WEST 1234 5698 7654 32; IBAN GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("Account no. 12-345678 but accounting 12345678", [("account", "12-345678")]),
        ("SSN: 123-45-6789, ssn 000-12-3456", [("ssn", "123-45-6789")]),
        (
            'my_token = "made0up1for2tests"; password: forgotten',
            [("secret", "made0up1for2tests")],
        ),
        ("Version 3.11.4 costs 1,299.00 @ 20% off (2024-01-02).", []),
    ],
)
def test_detects_pii_from_context_without_false_positives(text, expected):
    [spans] = PiiScanner().spans(pa.array([text]))
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_find_personal_data_handles_edge_cases_and_long_texts(spark):
    long_text = generate_text(1, 50_000)
    texts = [
        None,
        "",
        "😀 a@b.co",
        f"{long_text} {CARD_NUMBER}",
        "9" * 100_000 + ".1.1.1",
        "a@" * 50_000,
        "0" * 5000 + ".1.1.1",
    ]
    actual = collect_by_key(
        "doc_id",
        find_personal_data(
            with_conflicting_columns(create_documents_df(spark, texts), "spans")
        ),
        "spans",
    )
    assert [
        [tuple(span.values()) for span in actual[doc_id]]
        for doc_id in range(len(texts))
    ] == [
        [],
        [],
        [("email", 2, 8)],
        [("card", len(long_text) + 1, len(long_text) + 17)],
        [],
        [],
        [("ip", 0, 5006)],
    ]
    assert find_personal_data(create_documents_df(spark, [])).count() == 0


def test_masking_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    rows = [
        (1, "to root@10.0.0.1, or 10.0.0.2", 29),
        (2, None, None),
        (None, "clean", 99),
        (None, "clean", 99),
    ]
    masked_df = mask_personal_data(
        create_df(spark, rows, "doc_id long, text string, n_chars long"), "n_chars"
    )
    assert [tuple(row.values()) for row in collect_records(masked_df)] == [
        (1, "to <EMAIL>, or <IP>", 19),
        *rows[1:],
    ]
