"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
Filter stages collapse duplicate rows, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bpe import encode_documents
from playmart.llm.corpus import filter_kept_documents, read_table
from playmart.llm.exact_dedup import find_exact_duplicates
from playmart.llm.jaccard import find_jaccard_components
from playmart.llm.mixing import plan_mix, apply_mix_plan
from playmart.llm.quality import score_quality
from playmart.llm.queries import SOURCE_WEIGHTS, word_vocabulary
from playmart.session import build_session
from playmart.sources.files import SharedPath
from playmart.sources.scratch import new_scratch_path, scratch_scope


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Documents with no words never pass."""
    labels = read_table(spark, sf_dir, "labels")
    return filter_kept_documents(
        docs, score_quality(docs, labels, F.col("source"), F.col("lang"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (ties: lowest ID)."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return filter_kept_documents(
        docs, find_jaccard_components(docs, width=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving the total word count."""
    return apply_mix_plan(docs, plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row, including duplicates."""
    encoded = encode_documents(docs, word_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", drop_poor_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared scratch directory and read back. The stage's
    temporary files and the previous stage's output are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for _, stage in STAGES:
        stage_path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        if previous_path:
            SharedPath(spark, previous_path).delete()
        docs = spark.read.parquet(stage_path)
        previous_path = stage_path
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a corpus of documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run_pipeline(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
