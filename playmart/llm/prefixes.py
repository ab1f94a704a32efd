"""Prefix filtering with token combinations (Wang et al., 2016).

Tokens are sorted in a global order, rarest first. If at most d tokens of a set may be missing from
a similar set, the two must share one of its first d + 1. Frequent tokens produce many false
positives, so a token in the k-th frequency class is only used in combination with k - 1 others from
the same class and hash bucket. A bucket of n such tokens with no shared k-combination implies at
least n - k + 1 missing tokens, and the prefix is extended until this lower bound totals d + 1.
Similar sets must then share a *signature*: a rare token, or a combination of frequent ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, islice
from math import ceil
from operator import xor

import numpy as np

from playmart.llm.shingles import quantize_document_frequency


@dataclass(frozen=True)
class PrefixSignatureScheme:
    """Generates prefix signatures for a Jaccard ``threshold``.

    Tokens with a document frequency up to about ``class_limits[0]`` are used individually, those
    up to the next limit are combined in pairs, and so on.
    """

    threshold: Fraction
    class_limits: Sequence[int]

    def signatures(self, tokens: np.ndarray, levels: np.ndarray) -> dict[int, bool]:
        """Map each signature of a set to whether it is *indexed*. Empty if no other set can match.

        The smaller set of a pair can have fewer unshared tokens, so it needs a shorter prefix. The
        signatures of that prefix are the indexed ones, and a candidate pair shares a signature that
        is indexed in at least one of the two sets.
        """
        size = len(tokens)
        n_singletons = int(np.count_nonzero(levels == 0))
        min_match_size = ceil(self.threshold * size)
        probe_prefix_len = size - min_match_size + 1 - n_singletons
        if not size or probe_prefix_len <= 0:
            return {}
        index_prefix_len = (
            size
            - ceil(2 * self.threshold / (1 + self.threshold) * size)
            + 1
            - n_singletons
        )
        order = np.argsort(levels, kind="stable")[n_singletons:]
        sorted_tokens = tokens[order].view(np.int64).tolist()
        limits = quantize_document_frequency(np.array(self.class_limits))
        arities = (1 + np.searchsorted(limits, levels[order])).tolist()

        result: dict[int, bool] = {}
        # Both sets must use the same buckets, so the bucket count depends on the smaller set's size.
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            n_buckets = max(1, ceil((1 - self.threshold) * 2 ** (band - 1)))
            prefixes = [
                list(
                    islice(
                        _iter_signature_steps(sorted_tokens, arities, n_buckets),
                        probe_prefix_len,
                    )
                )
            ]
            if len(prefixes[0]) < probe_prefix_len:
                # Fall back to single tokens so that two sets too short for combinations still match.
                prefixes.append([[token] for token in sorted_tokens[:probe_prefix_len]])
            indexed_steps = index_prefix_len if band == size.bit_length() else 0
            for prefix in prefixes:
                for step, signatures in enumerate(prefix):
                    for signature in signatures:
                        result[signature] = (
                            result.get(signature) or step < indexed_steps
                        )
        return result


def _iter_signature_steps(
    tokens: Sequence[int], arities: Sequence[int], n_buckets: int
) -> Iterator[list[int]]:
    """Yield the signatures completed by each token that raises the lower bound on missing tokens."""
    buckets = defaultdict(list)
    for token, arity in zip(tokens, arities):
        bucket = buckets[arity, token % n_buckets]
        if len(bucket) >= arity - 1:
            yield [
                reduce(xor, others, token) for others in combinations(bucket, arity - 1)
            ]
        bucket.append(token)
