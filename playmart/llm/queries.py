"""Queries that run each operator over a full corpus directory with its production settings.

A corpus directory holds the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bpe import Vocabulary, round_trip_documents
from playmart.llm.corpus import held_out, read_table
from playmart.llm.exact_dedup import find_exact_duplicates
from playmart.llm.hamming import find_nearest_codes, binarize_embedding
from playmart.llm.jaccard import find_jaccard_components
from playmart.llm.licenses import scan_licenses
from playmart.llm.mixing import make_cyclic_weights, plan_mix
from playmart.llm.quality import score_quality
from playmart.llm.secret_scan import BASE_RULES, scan_secrets
from playmart.llm.toxicity import fit_toxicity, score_toxicity
from playmart.llm.url_filter import filter_urls
from playmart.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = make_cyclic_weights((1, 2, 3))
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers.

    Reads from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``.
    """
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.85 over four-word shingles.
    """
    components_df = find_jaccard_components(
        read_table(spark, corpus_dir, "documents"), width=4, threshold=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, excluding holdout labels from training.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    train_labels_df = read_table(spark, corpus_dir, "labels").filter(~held_out())
    documents_df = read_table(spark, corpus_dir, "documents")
    scores_df = score_quality(
        documents_df, train_labels_df, F.col("source"), F.col("lang")
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        held_out(),
        "score",
        predicted,
        "kept",
        "text_score",
        "host_score",
        "path_score",
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return round_trip_documents(
        read_table(spark, corpus_dir, "documents"), word_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, scanning with a new ledger."""

    def filter_findings_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_table(spark, corpus_dir, "documents"), new_scratch_path(spark)
    ).select(
        "doc_id",
        *(
            F.size(filter_findings_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_findings_by_kind(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings"), "kind").alias("spans"),
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's highest-coverage license, if any.

    All matches are also listed as ``license:start:end`` spans.
    """
    candidates = F.transform(
        "matches", lambda match: F.struct(match.coverage, match.license)
    )
    best_match = F.array_max(candidates)
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        best_match["license"].alias("license"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        _format_spans(F.col("matches"), "license").alias("spans"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan how many words to sample from each document.

    Source weights cycle through 1, 2 and 3, and sampling is capped at 3 epochs.
    """
    return plan_mix(read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS).drop(
        "document"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 50th embedding.

    Searches all embeddings by the Hamming distance between their sign bits.
    """
    embeddings_df = read_table(spark, corpus_dir, "embeddings")
    codes_df = embeddings_df.select(
        "vec_id", binarize_embedding(F.col("embedding"))
    ).toDF("id", "code")
    return find_nearest_codes(codes_df.filter(F.col("id") % 50 == 0), codes_df, k=10)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentence spans.

    Holdout labels are excluded from training.
    """
    documents_df = read_table(spark, corpus_dir, "documents")
    model = fit_toxicity(
        documents_df, read_table(spark, corpus_dir, "labels").filter(~held_out())
    )
    return score_toxicity(documents_df, model).select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(F.col("sentences")).alias("offending_spans"),
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents")).drop(
        "document"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page. Unmatched pages are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = spark.tvf.inline(rules_array).toDF("verdict", "host", "path")
    return filter_urls(read_table(spark, corpus_dir, "pages"), rules_df)


def _format_spans(spans: Column, *labels: str) -> Column:
    fields = (*labels, "start", "end")
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted_spans, ",")
