"""Document quality scoring from text features and site priors, by hierarchical empirical Bayes.

The fraction of good documents under a path is shrunk toward its host's, and the host's toward the
corpus mean. Shrinkage strength is estimated from the variance between hosts and between paths, so
sparse sites stay near their parent. That fraction is a document's prior, and the style classifier
provides the likelihood ratio.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import map_column
from playmart.llm.corpus import (
    sample_by_hash,
    document_key,
    average_labels,
    text_or_empty,
)
from playmart.llm.style import FEATURE_NAMES, StyleModel, measure_style
from playmart.llm.url_filter import parse_host_and_path
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import filter_not_null
from playmart.sources.scratch import materialize, materialized

# Bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9
_PROBABILITY_EPSILON = 1e-6


def extract_site_levels(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and first directory, the two hierarchy levels for ``score_quality``."""
    host, path = parse_host_and_path(url)
    return host, F.regexp_extract(path, "^/[^/]*/", 0)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Estimate the probability that each document is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` for a subset of the documents.

    Returns ``document``, ``doc_id``, the text-only probability ``text_score``, ``host_score``,
    ``path_score``, the combined ``score``, and ``kept``, which is true if ``score`` is at least
    0.5. The classifier is fitted on at most ``max_training_rows`` labelled rows. Site scores are
    leave-one-out, and use each other document's label if it has one, else its text score.

    A null host or path is treated as an empty string. A text without words scores 0; if there are
    no labels, all other texts score 0.5. Duplicate rows count as separate documents, and duplicate
    labels are averaged.
    """
    texts = docs.select(
        document_key(),
        "doc_id",
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        text_or_empty().cast("binary").alias("text"),
    )
    features = map_column(
        texts, "text", measure_style, ", ".join(f"{n} double" for n in FEATURE_NAMES)
    )
    with materialized(
        skew_aware_join(features, average_labels(labels, "quality"), "doc_id", "left")
    ) as joined:
        model = _fit_style_model(
            sample_by_hash(filter_not_null(joined, "label"), max_training_rows)
        )
        predictions = materialize(
            joined.withColumns(
                {"log_odds": model.log_odds(), "wordless": F.col("log_words") == 0}
            ).drop(*FEATURE_NAMES)
        )
    text_scored = predictions.withColumn("text_score", _sigmoid(F.col("log_odds")))
    site_scored = _with_site_scores(
        text_scored.withColumn("vote", F.coalesce("label", "text_score"))
    )
    log_likelihood_ratio = F.col("log_odds") - log(
        model.good_share / (1 - model.good_share)
    )
    prior = F.least(
        F.greatest("path_score", F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    score = F.when(F.col("wordless"), 0.0).otherwise(
        _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior)))
    )
    return site_scored.select(
        "document",
        "doc_id",
        "text_score",
        "host_score",
        "path_score",
        score.alias("score"),
    ).withColumn("kept", F.col("score") >= 0.5)


def _fit_style_model(sample: DataFrame) -> StyleModel:
    table = sample.select(*FEATURE_NAMES, "label").toArrow()
    features = np.column_stack([table[name].to_numpy() for name in FEATURE_NAMES])
    return StyleModel.fit(features, table["label"].to_numpy())


def _with_site_scores(docs: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean quality of each row's host and path."""
    # Sum as decimals so the result does not depend on row order.
    good_sum = F.sum(F.col("vote").cast("decimal(13, 12)")).alias("path_good")
    per_path = docs.groupBy("host", "path").agg(
        F.count("*").alias("path_docs"), good_sum
    )
    with materialized(per_path) as path_stats:
        host_stats = path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
        )
        total_docs, total_good = path_stats.agg(
            F.sum("path_docs"), F.sum("path_good")
        ).first()
        global_mean = F.lit((float(total_good or 0) + 1) / ((total_docs or 0) + 2))
        host_strength = _estimate_prior_strength(host_stats, "host", global_mean)
        site_stats = materialize(skew_aware_join(path_stats, host_stats, "host"))
    path_strength = _estimate_prior_strength(
        site_stats, "path", _posterior_mean("host", global_mean, host_strength)
    )
    host_score = _posterior_mean("host", global_mean, host_strength, F.col("vote"))
    path_score = _posterior_mean("path", host_score, path_strength, F.col("vote"))
    joined = skew_aware_join(docs, site_stats, ["host", "path"])
    return joined.withColumns({"host_score": host_score, "path_score": path_score})


def _posterior_mean(
    level: str, prior_mean: Column, strength: float, own_vote: Column | None = None
) -> Column:
    """Return a site's posterior mean under a beta prior, excluding ``own_vote`` if given."""
    n_good = F.col(f"{level}_good").cast("double")
    n_docs = F.col(f"{level}_docs")
    if own_vote is not None:
        n_good, n_docs = n_good - own_vote, n_docs - 1
    return (n_good + prior_mean * strength) / (n_docs + strength)


def _estimate_prior_strength(
    site_stats: DataFrame, level: str, prior_mean: Column
) -> float:
    """Estimate the beta prior's strength, in documents, from the overdispersion across sites."""
    n_good = F.col(f"{level}_good").cast("double")
    n_docs = F.col(f"{level}_docs")
    variance = prior_mean * (1 - prior_mean)
    excess_variance, max_excess = site_stats.agg(
        F.sum(n_docs * (n_good / n_docs - prior_mean) ** 2 - variance),
        F.sum((n_docs - 1) * variance),
    ).first()
    if not max_excess or excess_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(float(f"{max_excess / excess_variance - 1:.6g}"), _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
