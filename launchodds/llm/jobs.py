"""Jobs that run the corpus operators on a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from launchodds.errors import MissingInputError
from launchodds.functions.conditions import first_matching_key
from launchodds.llm import bpe, warc
from launchodds.llm.decontamination import flag_contamination
from launchodds.llm.language import fit_language_model, label_languages
from launchodds.llm.near_duplicates import SIMILARITY_THRESHOLD, cluster_near_duplicates
from launchodds.llm.personal_data import BASIC_KINDS, find_personal_data
from launchodds.llm.quality import fit_quality, grade_texts
from launchodds.llm.token_counts import count_tokens, read_vocabulary
from launchodds.llm.token_records import read_records, write_records
from launchodds.llm.vector_search import VectorIndex
from launchodds.operators.layout import ensure_parallelism
from launchodds.sources import storage
from launchodds.sources.output import Output
from launchodds.sources.tables import read_parquet, require_columns

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOXIC, JUNK, CLEAN = range(3)

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``labels`` or ``embeddings`` and validate its required columns."""
    df = read_parquet(spark, storage.join(data_dir, f"{name}.parquet"), f"table {name}")
    return require_columns(df, _REQUIRED_COLUMNS[name], f"table {name}")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if set, otherwise the path of ``default_name`` under ``$TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder with {default_name}."
        )
    return path or storage.join(os.environ["TOKENIZER_DIR"], default_name)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout excluded from language model training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents outside the holdout, then predict the language and language spans of every document."""
    docs = _read_documents(spark, data_dir)
    predictions = label_languages(docs, fit_language_model(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def tokenize_with_digests(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.encode(
        docs, resolve_vocabulary_path(tokenizer_file, BPE_FILE), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the digests of both results."""
    return tokenize_with_digests(_read_documents(spark, data_dir), tokenizer_file).drop(
        "ids"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in every document, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_KINDS
        ],
        sha2(format_spans(filter_spans(*BASIC_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map toxicity and quality labels to ``TOXIC``, non-toxic ``JUNK`` or ``CLEAN``, or null if inconclusive."""
    is_toxic = col("toxic") == 1
    is_good = col("quality") == 1
    grade = first_matching_key(
        {TOXIC: is_toxic, JUNK: ~is_toxic & ~is_good, CLEAN: ~is_toxic & is_good}
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Train on the labelled documents, then grade every document and flag those likely to be clean."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(
        docs,
        labels_to_grades(read_corpus_table(spark, data_dir, "labels")),
        max_examples,
    )
    return grade_texts(docs, model, CLEAN).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 20, neighbours: int = 20
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector whose id is divisible by ``every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.where(col("vec_id") % every == 0), neighbours
    )


def convert_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the ARC files under ``data_dir`` to WARC and list the output files."""
    return warc.convert_arc_to_warc(
        warc.list_archives(spark, data_dir, "*.{arc,arc.gz}"),
        Output(spark, output_dir).path("warc"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids as binary records, read them back, and return each record's offset, length and checksum."""
    tokens_dir = Output(spark, output_dir).path("tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_records(
        docs, tokens_dir, resolve_vocabulary_path(tokenizer_file, BPE_FILE), end_id
    )
    return read_records(spark, tokens_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster exact and near duplicates, and flag all but the smallest ``doc_id`` in each cluster as duplicates."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir), similarity)
    return clusters.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count the tokens in every document using a unigram vocabulary."""
    vocabulary = read_vocabulary(
        resolve_vocabulary_path(vocabulary_file, SENTENCEPIECE_FILE)
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )
