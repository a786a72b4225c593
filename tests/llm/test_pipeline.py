"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from tokenizers import Tokenizer

import corpus_pipeline
from launchodds.llm.jobs import BPE_FILE
from launchodds.sources.scratch import materialize_parquet
from tests.llm.support import (
    create_documents_df,
    make_near_duplicate,
    generate_text,
    create_df,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_by_key

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(99, 20)


def write_data_dir(spark, data_dir, rows) -> str:
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "class_id",
        "contaminated",
        "spans",
        "ids",
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_stages_produce_expected_rows_and_preserve_schema(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 20_000 if doc_id == 1 else 50)
        for doc_id in range(12)
    }
    dirty_texts = {
        20: None,
        21: "",
        22: "1 + 2",
        23: "αβγ δεζ ηθι",
        30: clean_texts[3],
        31: clean_texts[4] + " more",
        40: f"{generate_text(40, 50)} {BENCHMARK_ITEM}",
        50: f"{generate_text(50, 50)} made.up@example.org",
    }
    rows = [
        (n, text, "aa" if n in clean_texts else None, None, len(text or ""))
        for n, text in (clean_texts | dirty_texts).items()
    ]
    data_dir = write_data_dir(spark, tmp_path, [*rows, rows[0]])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    extra_ids_by_stage = [[0, 30, 31, 40, 50], [40, 50], [50], [50]]
    for (_, stage), extra_ids in zip(
        corpus_pipeline.STAGES, extra_ids_by_stage, strict=False
    ):
        output_df = materialize_parquet(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert sorted(
            row.doc_id for row in output_df.select("doc_id").collect()
        ) == sorted([*clean_texts, *extra_ids])
        docs_df = output_df

    texts = clean_texts | {50: f"{generate_text(50, 50)} <EMAIL>"}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    assert collect_by_key("doc_id", docs_df, "text") == texts
    assert collect_by_key("doc_id", docs_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(
            "doc_id", corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "ids"
        )
        == expected
    )


def test_deduplicates_large_near_duplicate_cluster(spark):
    # Synthetic near-duplicates, each with 10% of its words replaced.
    original_text = generate_text(1, 100)
    docs_df = create_documents_df(
        spark,
        [
            original_text,
            *[make_near_duplicate(original_text, 10, seed) for seed in range(5000)],
        ],
    )
    assert collect_by_key(
        "doc_id", corpus_pipeline.deduplicate_documents(spark, docs_df, ""), "text"
    ) == {0: original_text}


def test_language_filter_only_drops_texts_without_letters_when_unlabelled(spark):
    docs_df = create_df(
        spark, [(1, "word", None, None, 4), (2, "12", None, None, 2)], DOCUMENTS_SCHEMA
    )
    assert collect_by_key(
        "doc_id", corpus_pipeline.filter_by_language(spark, docs_df, ""), "text"
    ) == {1: "word"}


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).count() == 0
