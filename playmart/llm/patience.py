"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

IndexPair = tuple[int, int]


def align_words(text: Sequence[str], template: Sequence[str]) -> list[IndexPair]:
    """Return the index pairs of matching words in ``text`` and ``template``, ascending in both.

    Words that occur exactly once in each sequence are anchors, and their longest increasing
    subsequence is kept. The gaps between anchors are aligned the same way, since a repeated word
    can be unique within a gap.
    """
    matched: list[IndexPair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_range),
                _index_word_positions(template, template_range),
            )
        )
        if anchors:
            matched += anchors
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
                if next_i - i > 1 and next_j - j > 1:
                    gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return _tighten_alignment(sorted(matched), text)


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    reversed_pairs = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _index_word_positions(
    words: Sequence[str], index_range: range
) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position in index_range:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text_index: dict[str, list[int]], template_index: dict[str, list[int]]
) -> list[IndexPair]:
    """Return the index pairs of words that occur exactly once on each side, in text order.

    If there are none, fall back to the first occurrence of the rarest shared word.
    """
    common = [
        (text_index[word], template_index[word])
        for word in text_index
        if word in template_index
    ]
    unique = [
        (text_pos[0], template_pos[0])
        for text_pos, template_pos in common
        if len(text_pos) == len(template_pos) == 1
    ]
    if unique or not common:
        return unique
    text_pos, template_pos = min(
        common, key=lambda positions: len(positions[0]) + len(positions[1])
    )
    return [(text_pos[0], template_pos[0])]


def _tighten_alignment(pairs: list[IndexPair], text: Sequence[str]) -> list[IndexPair]:
    """Shift each match to its word's last occurrence before the next match, to keep the span compact."""
    for index in reversed(range(len(pairs) - 1)):
        (text_pos, template_pos), (next_text_pos, _) = pairs[index], pairs[index + 1]
        nearest = next(
            i
            for i in range(next_text_pos - 1, text_pos - 1, -1)
            if text[i] == text[text_pos]
        )
        pairs[index] = nearest, template_pos
    return pairs
