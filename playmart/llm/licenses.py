"""Detect license texts and notices, including rewrapped or edited ones, by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence, Set
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.llm.batches import map_column
from playmart.llm.corpus import document_key, text_or_empty
from playmart.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from playmart.llm.patience import IndexPair, align_words

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_SCHEMA = "matches array<struct<license: string, start: bigint, end: bigint, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``document``, ``doc_id`` and the license ``matches`` of every row, in text order.

    A match has a ``license``, a ``start`` and exclusive ``end`` in code points, and a ``coverage``:
    the fraction of the template's words that were aligned. Case, punctuation and line breaks are
    ignored, and inserted words may lengthen a match by up to a third. Among overlapping matches,
    the highest score (aligned minus missing words) wins, with ties going to the earlier template.
    Null or empty texts have no matches, and duplicate rows get the same result.
    """
    scanner = LicenseScanner(templates, min_coverage)
    texts = docs.select(document_key(), "doc_id", text_or_empty())
    return map_column(
        texts, "text", lambda text: (scanner.scan(text),), _MATCHES_SCHEMA
    )


class LicenseMatch(NamedTuple):
    license: str
    start: int
    end: int
    coverage: float


class _WordMatch(NamedTuple):
    """A match in word positions, with ``last`` inclusive."""

    merit: int
    first: int
    last: int
    license: str
    coverage: float


class LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._patterns = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]

    def scan(self, text: str) -> list[LicenseMatch]:
        words = _words(text)
        vocabulary = set(words)
        candidates = [
            pattern for pattern in self._patterns if pattern.may_be_among(vocabulary)
        ]
        hits = [hit for pattern in candidates for hit in pattern.hits(words)]
        if not hits:
            return []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        matches, matched_mask = [], bytearray(len(words))
        for _, first, last, license, coverage in sorted(
            hits, key=lambda hit: -hit.merit
        ):
            if not any(matched_mask[first : last + 1]):
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                matches.append(
                    LicenseMatch(license, spans[first][0], spans[last][1], coverage)
                )
        return sorted(matches, key=lambda match: match.start)


class _CompiledTemplate:
    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self._license = template.license
        self._words = _words(template.text)
        self._required, self._vocabulary = set(_words(template.required)), set(
            self._words
        )
        self._needed = max(1, ceil(round(min_coverage * len(self._words), 9)))

    def may_be_among(self, words: Set[str]) -> bool:
        """Check whether a match is possible. This prefilter skips most texts with no false negatives."""
        return (
            self._required <= words
            and sum(w in words for w in self._words) >= self._needed
        )

    def hits(self, words: Sequence[str]) -> Iterator[_WordMatch]:
        """Yield matches from sliding windows, which keep words locally unique and matches compact."""
        template_size = len(self._words)
        stride = max(1, template_size // 8)
        window_size = _max_span_length(template_size) + stride - 1
        vocab_positions = [
            position for position, word in enumerate(words) if word in self._vocabulary
        ]
        previous_start = -stride
        for index, start in enumerate(vocab_positions):
            if start < previous_start + stride:
                continue
            previous_start = start
            if (
                bisect_left(vocab_positions, start + window_size, index) - index
                < self._needed
            ):
                continue
            window = words[start : start + window_size]
            if self._accepts(pairs := align_words(window, self._words)):
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield _WordMatch(
                    2 * len(pairs) - template_size,
                    first,
                    last,
                    self._license,
                    len(pairs) / template_size,
                )

    def _accepts(self, pairs: Sequence[IndexPair]) -> bool:
        if len(pairs) < self._needed or not self._required <= {
            self._words[j] for _, j in pairs
        }:
            return False
        text_span, template_span = (
            last - first + 1 for first, last in zip(pairs[0], pairs[-1])
        )
        return text_span <= _max_span_length(template_span)


def _max_span_length(n_words: int) -> int:
    return n_words + max(1, n_words // 3)


def _words(text: str) -> list[str]:
    return list(map(str.lower, _WORD_PATTERN.findall(text)))
