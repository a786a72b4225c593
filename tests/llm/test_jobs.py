"""End-to-end job tests on the sample corpus, checked against reference implementations or held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from launchodds.llm import jobs
from launchodds.llm.quality import fit_quality, grade_texts
from tests.llm.support import get_tokenizer_path
from tests.llm.test_personal_data import find_regex_matches
from tests.llm.test_vector_search import compute_recall
from tests.support import collect_by_key, collect_records


@pytest.fixture(scope="module")
def docs(medium_dir) -> list[dict]:
    return (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(jobs.BPE_FILE))


@pytest.fixture(scope="module")
def token_ids(docs, tokenizer) -> list[list[int]]:
    return [tokenizer.encode(doc["text"], add_special_tokens=False).ids for doc in docs]


def hex_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir, docs):
    actual = collect_by_key("doc_id", jobs.language_id(spark, medium_dir))
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        >= 0.97
    )


def test_benchmark_leaks_match_substring_search(spark, medium_dir, docs):
    items = [
        text.lower()
        for text in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        doc["doc_id"]: any(item in doc["text"].lower() for item in items)
        for doc in docs
    }
    assert (
        collect_by_key(
            "doc_id", jobs.benchmark_leaks(spark, medium_dir), "contaminated"
        )
        == expected
    )


def test_bpe_round_trip_digests_match_reference(
    spark, medium_dir, docs, tokenizer, token_ids
):
    actual = collect_by_key("doc_id", jobs.bpe_round_trip(spark, medium_dir))
    for doc, ids in zip(docs, token_ids, strict=True):
        digests = hex_digest(" ".join(map(str, ids))), hex_digest(
            tokenizer.decode(ids, skip_special_tokens=False)
        )
        assert tuple(actual[doc["doc_id"]].values()) == (
            doc["doc_id"],
            len(ids),
            *digests,
        )


def test_token_files_contain_all_token_ids(spark, medium_dir, docs, token_ids):
    actual = collect_by_key("doc_id", jobs.token_files(spark, medium_dir))
    token_arrays = [np.array([*ids, 2], "<u4") for ids in token_ids]
    for doc, ids, offset in zip(
        docs, token_arrays, [0, *accumulate(map(len, token_arrays))], strict=False
    ):
        assert tuple(actual[doc["doc_id"]].values()) == (
            doc["doc_id"],
            offset,
            len(ids),
            zlib.crc32(ids),
        )


def test_pii_spans_match_regex_reference(spark, medium_dir, docs):
    actual = collect_by_key("doc_id", jobs.personal_data(spark, medium_dir))
    for doc in docs:
        row = actual[doc["doc_id"]]
        spans = [":".join(map(str, span)) for span in find_regex_matches(doc["text"])]
        assert row["base_sha256"] == hex_digest(",".join(spans)) and row[
            "spans"
        ].startswith(",".join(spans))
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )


def test_quality_filter_accuracy_on_held_out_documents(spark, medium_dir):
    corpus = jobs.read_corpus_table(spark, medium_dir, "documents")
    ratings = jobs.labels_to_grades(jobs.read_corpus_table(spark, medium_dir, "labels"))
    model = fit_quality(corpus, ratings.where(~jobs.is_held_out()))
    graded = collect_records(
        grade_texts(
            corpus.join(ratings.where(jobs.is_held_out()), "doc_id"), model, jobs.CLEAN
        )
    )
    assert (
        np.mean([row["keep"] == (row["grade"] == jobs.CLEAN) for row in graded]) >= 0.93
    )
    assert np.mean([row["keep"] for row in graded if row["grade"] == jobs.TOXIC]) <= 0.2


def test_nearest_vectors_recall(spark, medium_dir):
    vectors = np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            collect_records(jobs.nearest_vectors(spark, medium_dir)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )
