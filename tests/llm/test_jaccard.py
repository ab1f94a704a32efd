from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from playmart.llm import jaccard, tiles
from playmart.llm.prefixes import PrefixSignatureScheme
from tests.helpers import sort_rows, rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, words


def shingles(text: str | None, width: int) -> frozenset:
    tokens = tuple((text or "").encode().lower().split())
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tokens[start : start + width] for start in starts)


def is_similar(a: frozenset, b: frozenset, threshold: float) -> bool:
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * len(a | b)


def brute_force(documents: list[tuple], width: int, threshold: float) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in documents]
    components = [{index} for index in range(len(documents))]
    for a, b in combinations(range(len(documents)), 2):
        if components[a] is not components[b] and is_similar(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = (
        min({documents[m][0] for m in component} - {None}, default=None)
        for component in components
    )
    return sort_rows(
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(documents, shingle_sets, min_ids)
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicate clusters by repeatedly editing copies of long and very short texts.

    The long texts also share a common passage.
    """
    rng, texts = Random(seed), []
    shared_passage = words(rng, 25)
    for length, cluster_size in [
        (90, 110),
        (40, 50),
        (12, 30),
        (3, 20),
        *[(130, 4)] * 10,
    ]:
        cluster = [words(rng, length, 300) + shared_passage * (length > 50)]
        while len(cluster) < cluster_size:
            variant = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                start = rng.randrange(len(variant) + 1)
                variant[start : start + rng.randrange(3)] = words(
                    rng, rng.randrange(3), 20
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (50, 80, 85, 100)]
)
def test_similar_sets_always_share_an_indexed_signature(threshold):
    rng = np.random.default_rng(0)
    scheme = PrefixSignatureScheme(threshold, (4, 64))
    num_checked = 0
    for _ in range(3000):
        size = int(rng.choice([2, 5, 9, 17, 35, 70, 140]))
        tokens = np.sort(rng.integers(0, 2**64, size, np.uint64))
        mask_a, mask_b = rng.random((2, size)) > rng.random(2)[:, None] * float(
            1 - threshold
        )
        levels = rng.integers(rng.choice([1, 7, 19]), 30, size).astype(np.int8)
        levels[(mask_a != mask_b) & (rng.random(size) < rng.random())] = rng.choice(
            [0, 1]
        )
        if mask_a.any() and (mask_a & mask_b).sum() >= threshold * int(
            (mask_a | mask_b).sum()
        ):
            signatures_a, signatures_b = (
                scheme.signatures(tokens[mask], levels[mask])
                for mask in (mask_a, mask_b)
            )
            assert any(
                signatures_a[shared] or signatures_b[shared]
                for shared in signatures_a.keys() & signatures_b
            )
            num_checked += 1
    assert num_checked > 500


def test_frequent_tokens_produce_only_composite_signatures():
    tokens = np.sort(np.random.default_rng(1).integers(0, 2**63, 200, np.uint64))
    scheme = PrefixSignatureScheme(Fraction(4, 5), (4, 64))
    single_tokens = set(tokens.tolist())
    assert scheme.signatures(tokens, np.full(200, 3, np.int8)).keys() <= single_tokens
    for level in (10, 25):
        signatures = scheme.signatures(tokens, np.full(200, level, np.int8))
        assert signatures and single_tokens.isdisjoint(signatures)
    assert not scheme.signatures(tokens, np.zeros(200, np.int8))


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (2, 0.8)])
def test_components_match_brute_force_with_small_slices(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(tiles, "SLICE_TOKENS", 3000)
    monkeypatch.setattr(jaccard, "LARGE_COMPONENT", 5)
    documents = generate_near_duplicates(seed=width)
    result = jaccard.find_jaccard_components(
        create_documents_df(spark, documents), width, threshold, (3, 20)
    )
    actual = rows(result, "doc_id", "n_shingles", "component_id")
    assert actual == brute_force(documents, width, threshold)


def test_edges_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SLICE_TOKENS", 8000)
    documents = generate_near_duplicates(seed=7)
    canonical_ids = {}
    expected_members = [
        (
            doc_id,
            canonical_ids.setdefault(shingles(text, 5), doc_id) if text else doc_id,
        )
        for doc_id, text in documents
    ]
    expected_pairs = [
        (canonical_ids[a], canonical_ids[b])
        for a, b in combinations(canonical_ids, 2)
        if is_similar(a, b, 0.8)
    ]
    edges = jaccard.find_jaccard_edges(
        create_documents_df(spark, documents), class_limits=(3, 20)
    )
    assert rows(edges.members) == expected_members
    assert rows(edges.pairs) == expected_pairs


def test_large_near_duplicate_cluster_is_verified_at_linear_cost(spark, monkeypatch):
    base_text = " ".join(words(Random(2), 60))
    row_counts = []

    def verify_tiles_spy(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return tiles.verify_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard, "verify_tiles", verify_tiles_spy)
    result = jaccard.find_jaccard_components(
        create_documents_df(spark, ((n, f"{base_text} {n}") for n in range(6000)))
    )
    assert rows(result.groupBy("component_id").count()) == [(0, 6000)]
    assert sum(row_counts) < 2.1 * 6000


def test_handles_edge_case_rows_and_threshold_boundary(spark, large_plans):
    tokens = [f"t{i}" for i in range(23)]
    documents = [
        *EDGE_CASE_ROWS,
        (1, "A TEXT\twithout an id"),
        (2, "É"),
        (3, "é"),
        (4, " ".join(tokens)),
        (5, " ".join(tokens[3:])),
        (6, " ".join(tokens[:-4])),
        (7, "other opening " + LONG_TEXT),
    ]
    result = jaccard.find_jaccard_components(
        create_documents_df(spark, documents), 4, 0.85
    )
    actual = rows(result, "doc_id", "n_shingles", "component_id")
    assert actual == brute_force(documents, 4, 0.85)
    assert {(5, 17, 4), (6, 16, 6), (9002, 0, 9002), (None, 2, 1)} <= set(actual)
    assert rows(result.filter("NOT kept"), "doc_id") == [(5,), (9007,), (None,)]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_jaccard_components(create_documents_df(spark, []), threshold=0)
