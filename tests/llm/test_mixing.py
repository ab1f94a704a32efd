from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.mixing import make_fixed_weights, plan_mix, apply_mix_plan
from tests.helpers import NO_PARTITION_COALESCING, rows, settings
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, words

SCHEMA = "doc_id long, text string, source string, n_chars long"


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets, budget, uncapped = {}, sum(sizes.values()), set(sizes)
    while uncapped:
        per_weight = Fraction(budget, sum(weights[source] for source in uncapped))
        capped = {
            source
            for source in uncapped
            if weights[source] * per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weights[source] * per_weight for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        budget, uncapped = (
            budget - sum(3 * sizes[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assign_round_robin_weights(sources) -> dict:
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}


def test_source_mix_meets_word_target_for_each_source(spark, corpus_dir):
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "source", "text")
    sizes = sum_by_key((source, count_words(text)) for _, source, text in docs)
    targets = compute_expected_targets(sizes, assign_round_robin_weights(sizes))
    plan = rows(queries.source_mix(spark, corpus_dir))
    assert [row[:4] for row in plan] == [
        (doc_id, count_words(text), sizes[source], pytest.approx(targets[source]))
        for doc_id, source, text in docs
    ]
    sampled_words = sum_by_key(
        (source, row[4]) for (_, source, _), row in zip(docs, plan)
    )
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)
    assert all(0 <= n_sampled <= 3 * size for _, size, _, _, n_sampled in plan)
    assert sum(
        n_sampled % size > 0 for _, size, _, _, n_sampled in plan if size
    ) <= len(sizes)
    with settings(
        spark, {**NO_PARTITION_COALESCING, "spark.sql.shuffle.partitions": "23"}
    ):
        assert rows(queries.source_mix(spark, corpus_dir)) == plan


def test_apply_mix_plan_meets_word_targets_on_edge_case_rows(spark, large_plans):
    rng = Random(4)
    sources = ["hot"] * 9 + [None, "", "B", "a", "￿", "\U00010000"]
    texts = [
        *EDGE_CASE_ROWS[:-1],
        *((doc_id, "\n".join(words(rng, doc_id % 40))) for doc_id in range(300)),
    ]
    input_rows = [
        (doc_id, text, rng.choice(sources), len(text or "")) for doc_id, text in texts
    ]
    input_rows += [
        input_rows[-1],
        (400, None, "silent", None),
        (*EDGE_CASE_ROWS[-1], "long", 0),
    ]
    sizes = sum_by_key((source, count_words(text)) for _, text, source, _ in input_rows)
    targets = compute_expected_targets(sizes, assign_round_robin_weights(sizes))
    docs_df = create_documents_df(spark, input_rows, SCHEMA)
    mixed_df = apply_mix_plan(docs_df, plan_mix(docs_df, queries.SOURCE_WEIGHTS))
    assert mixed_df.dtypes == docs_df.dtypes
    mixed_rows = rows(mixed_df, "doc_id", "text", "source", "n_chars")
    sampled_words = sum_by_key(
        (source, count_words(text)) for _, text, source, _ in mixed_rows
    )
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)
    full_texts = {row[0]: row[1] for row in input_rows}
    truncated = set(mixed_rows) - set(input_rows)
    assert truncated and all(
        full_texts[doc_id].startswith(text) and n == len(text)
        for doc_id, text, _, n in truncated
    )


def test_plan_mix_with_fixed_weights_and_reduced_budget(spark):
    input_rows = [
        (doc_id, "ten words " * 5, ["a", None, "unlisted"][doc_id % 3], 50)
        for doc_id in range(30)
    ]
    docs_df = create_documents_df(spark, input_rows, SCHEMA)
    plan_df = plan_mix(
        docs_df, make_fixed_weights({"a": 4, None: 1}), share=0.5, max_epochs=1
    )
    words_by_source = sum_by_key(
        (doc_id % 3, n_sampled)
        for doc_id, n_sampled in rows(plan_df, "doc_id", "taken")
    )
    assert words_by_source == {0: 100, 1: 50, 2: 0}
