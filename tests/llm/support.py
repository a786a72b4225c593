"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from launchodds.operators.small import literal_table

SYLLABLES = {
    "aa": "ka lo mi su te ran vo pel".split(),
    "bb": "sch ung ber ach zei gen dür wä".split(),
    "cc": "oux eau qué tre lle çon oi ment".split(),
    "ru": "ка ло ми су те ран во пел".split(),
}


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer vocabulary."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, num_changes: int, seed: int) -> str:
    """Replace ``num_changes`` words at random positions with synthetic ones."""
    words = text.split()
    replacements = generate_text(seed, num_changes, "bb").split()
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_changes),
        replacements,
        strict=True,
    ):
        words[index] = word
    return " ".join(words)


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    return literal_table(spark, rows, schema).coalesce(2)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names might collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: lit("clutter")
            for name in ("odd.name", "bucket", "node", "count", *names)
        }
    )


def edit_distance(source: Sequence, target: Sequence) -> int:
    """Compute the Levenshtein distance by dynamic programming over the full matrix."""
    prev_row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, start=1):
        row = [i]
        for j, target_item in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_item != target_item),
                )
            )
        prev_row = row
    return prev_row[-1]
