"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import pytest

from launchodds.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records

QUESTION_TEMPLATE = "{0} walks {2} {4} to see {1}, then {5} runs {3} {4} back with {6}."
QUESTION_TEXT = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 5, "miles", "Bob", "Alice")
PASSAGE = generate_text(7, 40, "cc")
BENCHMARK_ITEMS = [
    (1, QUESTION_TEXT),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "why is the night sky dark"),
    (5, "yes"),
    (6, None),
]
BEFORE = generate_text(1, 100) + ". "
AFTER = " " + generate_text(2, 100)
CASES = {
    "verbatim": (QUESTION_TEXT, 1, False),
    "shouted": (QUESTION_TEXT.upper(), 1, False),
    "lower case": (QUESTION_TEXT.lower().replace(" ", "\n"), 1, False),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Chen", "1,250.5", "twenty-two", "km", "Chen", "Mary Ann"
        ),
        1,
        True,
    ),
    "one name replaced by two": (
        QUESTION_TEMPLATE.format("Mary", "Chen", 4, 6, "km", "Chen", "Olga"),
        None,
        None,
    ),
    "two names replaced by one": (
        QUESTION_TEMPLATE.format("Chen", "Chen", 4, 6, "km", "Chen", "Chen"),
        None,
        None,
    ),
    "other words": (
        "Alice flies 3 miles to meet Bob, and Bob swims 5 miles home to Alice.",
        None,
        None,
    ),
    "equal items": (PASSAGE, 2, False),
    "thirteen words": (" ".join(PASSAGE.split()[5:18]), 2, False),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), None, None),
    "interrupted": (
        " ".join([*PASSAGE.split()[:10], "inserted", *PASSAGE.split()[10:20]]),
        2,
        False,
    ),
    "short item": ("Why is the night sky dark?", 4, False),
    "too short an item": ("yes", None, None),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return with_conflicting_columns(
        create_df(spark, BENCHMARK_ITEMS, "item_id long, text string"), "doc_id", "key"
    )


@pytest.fixture(scope="module")
def flagged(spark, benchmark_items) -> dict:
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [BEFORE + text + AFTER for text, _, _ in CASES.values()]
        ),
        "item_id",
        "owner",
    )
    rows_by_id = collect_by_key("doc_id", flag_contamination(docs, benchmark_items))
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_flags_only_contaminated_passages(flagged, case):
    _, item_id, reparameterised = CASES[case]
    row = flagged[case]
    assert (row["contaminated"], row["item_id"], row["reparameterised"]) == (
        item_id is not None,
        item_id,
        reparameterised,
    )


def test_reports_leak_span_coverage_and_item_count(flagged):
    row = flagged["new values"]
    assert row["text"][row["leak_start"] : row["leak_end"]] == CASES["new values"][
        0
    ].rstrip(".")
    assert (row["coverage"], flagged["thirteen words"]["coverage"]) == (1, 13 / 40)
    assert (
        row["n_items"],
        flagged["equal items"]["n_items"],
        flagged["other words"]["n_items"],
    ) == (1, 2, 0)


def test_drops_rows_by_full_text_regardless_of_doc_id(
    spark, benchmark_items, as_if_large
):
    clean = [(1, None), (2, ""), (3, "clean"), (3, "clean"), (None, "clean")]
    contaminated = [
        (3, QUESTION_TEXT),
        (None, QUESTION_TEXT),
        (4, f"{generate_text(3, 60_000)} {PASSAGE}"),
        (5, f"{PASSAGE} " * 200),
    ]
    docs = with_conflicting_columns(
        create_df(spark, clean + contaminated), "_row", "document"
    )
    actual = drop_contaminated(docs, benchmark_items)
    assert actual.columns == docs.columns
    assert sorted(
        ((row["doc_id"], row["text"]) for row in collect_records(actual)), key=str
    ) == sorted(clean, key=str)


def test_empty_tables(spark, benchmark_items):
    assert (
        flag_contamination(create_documents_df(spark, []), benchmark_items).count() == 0
    )
    assert (
        not flag_contamination(
            create_documents_df(spark, [QUESTION_TEXT]), benchmark_items.limit(0)
        )
        .first()
        .contaminated
    )
