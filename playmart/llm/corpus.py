"""Helpers for reading corpus tables, building document keys, and sampling labelled data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.ranking import filter_not_null, deduplicate_by_key

# ASCII whitespace that separates words, for use in a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

_HASH_RANGE = 2**62


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Return the ``document`` key used to join verdicts back to their source rows.

    The key sorts by ``doc_id``, nulls last. Rows with a null or shared ID are distinct documents
    if their texts differ, and duplicates otherwise.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("document")


def join_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join verdicts to ``docs`` on ``document``, nesting the source columns in the ``row`` struct.

    Rows with the same key are deduplicated, keeping the one with the lowest hash.
    """
    # Match the verdicts' key type exactly so that the join reuses the deduplication shuffle.
    join_key = (
        document_key().cast(verdicts.schema["document"].dataType).alias("document")
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    deduplicated = deduplicate_by_key(
        keyed_docs, ["document"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return deduplicated.join(verdicts, "document")


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` that the verdicts mark as ``kept``."""
    kept_keys = verdicts.filter("kept").select("document").distinct()
    return join_verdicts(docs, kept_keys).select("row.*")


def held_out() -> Column:
    """Return whether a row's ID is in the 20% holdout split reserved for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return fold.eqNullSafe(0).alias("held_out")


def average_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean ``label``, from 0 to 1, for each ``doc_id``, ignoring nulls."""
    valid_labels = filter_not_null(
        labels.select("doc_id", label_col), "doc_id", label_col
    )
    return valid_labels.groupBy("doc_id").agg(
        F.avg(F.col(label_col).cast("double")).alias("label")
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by ``doc_id`` hash.

    Rows are filtered down to roughly that count within their partitions before the shuffle.
    """
    fraction = min(1.0, max_rows / max(df.count(), 1))
    sample_hash = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(_HASH_RANGE))
    return (
        df.filter(sample_hash < int(fraction * _HASH_RANGE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )
