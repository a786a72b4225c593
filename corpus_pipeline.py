"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage consumes the full output of the previous stage. All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from launchodds.llm.decontamination import drop_contaminated
from launchodds.llm.jobs import is_held_out, read_corpus_table, tokenize_with_digests
from launchodds.llm.language import fit_language_model, label_languages
from launchodds.llm.near_duplicates import drop_near_duplicates
from launchodds.llm.personal_data import mask_personal_data
from launchodds.operators.layout import ensure_parallelism
from launchodds.sources.scratch import materialize_parquet

# Low enough to keep a document that is an even mix of three languages.
MIN_LANGUAGE_SCORE = 0.3


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or isn't in a language seen in the labelled training data.

    If there are no labelled documents to train on, only documents without letters are dropped.
    """
    docs = ensure_parallelism(docs, "doc_id")
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    labelled = label_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    return labelled.where(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, if present, for modified documents."""
    return mask_personal_data(docs, "n_chars" if "n_chars" in docs.columns else None)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("personal_data", redact_pii),
    ("bpe_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
