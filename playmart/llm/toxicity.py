"""Toxicity scoring by multiple-instance learning, with document labels and sentence scores.

A document is toxic if any of its sentences is, so its probability is their noisy-OR. Fitting this
to document labels attributes each label to the few sentences that explain it, and a single insult
counts as much in a long text as in a short one. A sentence's features are its words and their
stems (fixed-length prefixes).
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from math import expm1, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import flatten_list_array, map_column
from playmart.llm.corpus import (
    sample_by_hash,
    document_key,
    average_labels,
    text_or_empty,
)
from playmart.llm.noisy_or import MultiInstanceBags, fit_noisy_or, compute_hazard
from playmart.sources.scratch import materialized

_SENTENCE_PATTERN = re.compile(r"[^\s.!?][^.!?\n]*[.!?]*")
_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_STEM_LENGTH = min(_STEM_LENGTHS)

# Minimum document frequency and lift (toxic rate over non-toxic rate) for a feature to be selected.
_LEAST_DOCUMENTS, _LEAST_LIFT = 4, 2.0

# L1 penalties. A barely significant feature must explain about three labels that no other does.
_LASSO, _LASSO_OF_DOUBT = 0.05, 3.0

_SCORE_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass
class ToxicityModel:
    """Noisy-OR feature weights and the ``leak``, the hazard of a document with no known feature."""

    weights: Mapping[str, float]
    leak: float
    _heads: Collection[str] = field(init=False, repr=False)

    def __post_init__(self):
        self._heads = {feature[:_MIN_STEM_LENGTH] for feature in self.weights}

    def sentences(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """Yield the start, end and known features of each sentence that has any."""
        for sentence in _SENTENCE_PATTERN.finditer(text):
            words = [
                w
                for w in _WORD_PATTERN.findall(sentence[0].lower())
                if w[:_MIN_STEM_LENGTH] in self._heads
            ]
            if words and (
                features := sorted(
                    f for f in _extract_features(words) if f in self.weights
                )
            ):
                yield *sentence.span(), features

    def assess(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return a text's score and the most toxic sentences whose removal brings it below 0.5."""
        hazards = [
            (float(compute_hazard(sum(map(self.weights.get, features)))), start, end)
            for start, end, features in self.sentences(text)
        ]
        remaining_hazard = self.leak + sum(hazard for hazard, _, _ in hazards)
        score, offending = -expm1(-remaining_hazard), []
        for hazard, start, end in sorted(hazards, reverse=True):
            if -expm1(-remaining_hazard) < 0.5:
                break
            offending.append((start, end, -expm1(-hazard)))
            remaining_hazard -= hazard
        return score, sorted(offending)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` with ``doc_id`` and ``toxic`` columns, ignoring null labels.

    At most ``max_training_rows`` labelled documents are used. Identical texts are deduplicated and
    their labels averaged. Only the ``max_features`` most significant features are fitted. Without
    toxic examples, the model classifies nothing as toxic.
    """
    matched_labels = average_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(sample_by_hash(matched_labels, max_training_rows))
    labelled = docs.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id")
    with materialized(
        labelled.groupBy("text").agg(F.avg("label").alias("label"))
    ) as sample:
        threshold_ratios = _select_significant_features(sample, max_features)
        feature_ids = {feature: index for index, feature in enumerate(threshold_ratios)}
        featurizer = ToxicityModel(feature_ids, leak=0.0)

        def encode_sentences(text: str) -> tuple[list[list[int]]]:
            return (
                [
                    [feature_ids[f] for f in features]
                    for _, _, features in featurizer.sentences(text)
                ],
            )

        keyed = sample.withColumn("key", F.xxhash64("text"))
        table = map_column(
            keyed, "text", encode_sentences, "sentences array<array<int>>"
        ).toArrow()
    l1_penalties = (
        _LASSO + _LASSO_OF_DOUBT * np.array(list(threshold_ratios.values())) ** 4
    )
    weights, leak = fit_noisy_or(_build_bags(table.sort_by("key")), l1_penalties)
    return ToxicityModel(
        {f: w for f, w in zip(feature_ids, weights.tolist()) if w > 0}, leak
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``document``, ``doc_id``, ``score`` and the offending ``sentences`` for each row.

    Sentences have a ``start`` and an exclusive ``end`` in code points, and a ``score``. Scores
    depend only on the text, so duplicate rows score the same. A null or empty text gets the
    model's base rate.
    """
    texts = docs.select(document_key(), "doc_id", text_or_empty())
    return map_column(texts, "text", model.assess, _SCORE_SCHEMA)


def _extract_features(words: Collection[str]) -> set[str]:
    stems = (f"{word[:n]}-" for n in _STEM_LENGTHS for word in words if len(word) > n)
    return {*words, *stems}


def _select_significant_features(sample: DataFrame, limit: int) -> dict[str, float]:
    """Select features whose G statistic exceeds 2 log n, about the maximum of n noise features.

    Maps each feature to the ratio of that threshold to its statistic; lower is more significant.
    """
    n_docs, n_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not n_toxic or n_toxic == n_docs:
        return {}

    def extract_text_features(text: str) -> tuple[list[str]]:
        return (list(_extract_features(set(_WORD_PATTERN.findall(text.lower())))),)

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 1e-9, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    features = map_column(sample, "text", extract_text_features, "cues array<string>")
    counts = (
        features.select("label", F.explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    )
    toxic_count = F.col("bad")
    clean_count = F.col("good")
    n_clean = n_docs - n_toxic
    feature_rate = (toxic_count + clean_count) / n_docs
    g_statistic = sum(
        g_term(count, total * feature_rate)
        + g_term(total - count, total * (1 - feature_rate))
        for count, total in ((toxic_count, n_toxic), (clean_count, n_clean))
    )
    with materialized(
        counts.filter(toxic_count + clean_count >= _LEAST_DOCUMENTS)
    ) as candidates:
        high_lift = candidates.filter(
            toxic_count / n_toxic >= _LEAST_LIFT * clean_count / n_clean
        )
        threshold_ratios = high_lift.select(
            "cue", (2 * log(candidates.count() + 1) / g_statistic).alias("doubt")
        )
        return dict(
            threshold_ratios.filter("doubt < 1").orderBy("doubt", "cue").take(limit)
        )


def _build_bags(table: pa.Table) -> MultiInstanceBags:
    documents = table["sentences"].combine_chunks()
    feature_ids, offsets = flatten_list_array(pa.chunked_array([documents.flatten()]))
    return MultiInstanceBags(
        labels=table["label"].to_numpy(),
        bag_of=documents.value_parent_indices().to_numpy(),
        instance_of=np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
        features=feature_ids,
    )
