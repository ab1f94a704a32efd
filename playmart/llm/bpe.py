"""Byte-pair encoding and decoding with a given vocabulary."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import tokenizers
from pyspark.sql import DataFrame

from playmart.llm.batches import map_column
from playmart.llm.corpus import text_or_empty

_REMOVED_TOKEN = -1
_MEMO_BYTES = 64 * 2**20
_CACHE_ENTRY_BYTES = 140
_WORD_END_PATTERN = re.compile(r"(?<=\S)(?=[ \n])")
_PUNCTUATION_PATTERNS = {mark: re.compile(f"[{mark}](?<=[A-Za-z].)") for mark in ".,"}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates.

    Null or empty text produces an empty array.
    """
    encode = vocabulary.encoder()
    texts = docs.select("doc_id", text_or_empty())
    return map_column(
        texts, "text", lambda text: (encode(text),), "token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``; null decodes to empty text."""
    ids = encoded.select("doc_id", "token_ids")
    return map_column(
        ids, "token_ids", lambda ids: (vocabulary.decode(ids or []),), "text string"
    )


def round_trip_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode like ``encode_documents`` and add the ``decoded`` text in the same pass."""
    encode = vocabulary.encoder()

    def round_trip(text: str) -> tuple[np.ndarray, str]:
        ids = encode(text)
        return ids, vocabulary.decode(ids.tolist())

    texts = docs.select("doc_id", text_or_empty())
    return map_column(texts, "text", round_trip, "token_ids array<int>, decoded string")


class MergeTable:
    """Rank-ordered BPE merges, as (left, right, merged) IDs in a vocabulary of size ``tokens``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], tokens: int):
        self._merged = [merged_id for _, _, merged_id in merges]
        self._ranks: list[dict[int, int]] = [{} for _ in range(tokens)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Merge a word's symbols in O(n log n), lowest rank first and leftmost on ties.

        The symbols form a doubly linked list. A min-heap holds candidate merges, each with its rank
        and position packed into one integer. An entry is skipped as stale if the pair currently at
        its position has a different rank.
        """
        pair_ranks, merged_ids = self._ranks, self._merged
        ids = [*symbols, _REMOVED_TOKEN]
        size = len(symbols) + 1
        next_pos = [*range(1, size + 1)]
        prev_pos = [*range(-1, size - 1)]
        ranks = [pair_ranks[left].get(right) for left, right in zip(ids, ids[1:])]
        heap = [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            if ranks[left] != rank:
                continue
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[left] = next_pos[right]
            prev_pos[after] = left
            symbol = ids[left] = merged_ids[rank]
            ids[right], ranks[right] = _REMOVED_TOKEN, None
            rank = ranks[left] = pair_ranks[symbol].get(ids[after])
            if rank is not None:
                heappush(heap, rank * size + left)
            if before >= 0:
                rank = ranks[before] = pair_ranks[ids[before]].get(symbol)
                if rank is not None:
                    heappush(heap, rank * size + before)
        return [symbol for symbol in ids if symbol != _REMOVED_TOKEN]


class Vocabulary:
    """A BPE tokenizer loaded from a JSON file in the ``tokenizers`` library's format.

    The library is used only for normalization and pre-tokenization, which depend on its Unicode
    tables. The file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            tuple(map(self._ids.get, (left, right, left + right)))
            for left, right in pairs
        ]
        self._merges = MergeTable(merges, max(self._ids.values()) + 1)
        self._strings = {
            token_id: text for text, token_id in (self._ids | self._special).items()
        }
        self._bytes_of = _build_unicode_to_byte_map() if spec["decoder"] else None
        empty_model = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text to token IDs, caching the words it has seen.

        Special tokens in the text map to their IDs; none are added automatically.
        """
        word_cache = _BoundedCache(self._encode_word)
        # If the tokenizer lowercases and drops whitespace, ASCII words can skip pre-tokenization.
        use_fast_path = self._words("Ab, cd.\nEf") == ["ab", ",", "cd", ".", "ef"]

        def encode_chunk(chunk: str) -> bytes:
            if use_fast_path and chunk.isascii() and chunk.isalpha():
                return word_cache[chunk.lower()]
            return b"".join(map(word_cache.__getitem__, self._words(chunk)))

        chunk_cache = _BoundedCache(encode_chunk)
        split = (
            _split_on_spaces_and_newlines if use_fast_path else _WORD_END_PATTERN.split
        )
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        def encode(text: str) -> np.ndarray:
            buffers = []
            for part in special_pattern.split(text):
                if part in self._special:
                    buffers.append(array("i", [self._special[part]]))
                else:
                    buffers += map(chunk_cache.__getitem__, split(part))
            return np.frombuffer(b"".join(buffers), np.int32)

        return encode

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token IDs with the byte-level decoder if configured, or else join with spaces.

        Unknown IDs are skipped.
        """
        tokens = filter(None, map(self._strings.get, ids))
        if self._bytes_of is None:
            return " ".join(tokens)
        byte_chars = "".join(tokens).translate(self._bytes_of)
        return byte_chars.encode("latin-1", "replace").decode(errors="replace")

    def _words(self, chunk: str) -> list[str]:
        if self._normalizer is not None:
            chunk = self._normalizer.normalize_str(chunk)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(chunk)]

    def _encode_word(self, word: str) -> bytes:
        chars = [*word[:-1], word[-1] + self._word_end]
        symbols = [self._ids[char] for char in chars if char in self._ids]
        return array("i", self._merges.apply(symbols)).tobytes()


class _BoundedCache(dict):
    """A cache for a str-to-bytes function that is cleared when it exceeds its memory limit."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute, self._used = compute, 0

    def __missing__(self, key: str) -> bytes:
        if self._used > _MEMO_BYTES:
            self.clear()
            self._used = 0
        value = self[key] = self._compute(key)
        self._used += _CACHE_ENTRY_BYTES + len(key) + len(value)
        return value


def _split_on_spaces_and_newlines(text: str) -> list[str]:
    for mark, pattern in _PUNCTUATION_PATTERNS.items():
        text = pattern.sub(f" {mark}", text)
    return text.replace("\n", " ").split(" ")


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the bytes they encode; visible Latin-1 needs no mapping."""
    remapped_bytes = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, 256))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"]
    decoder = spec["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS if token.get(option)
        ]
    if model["type"] != "BPE":
        unsupported.append(model["type"])
    if not pre_tokenizer or pre_tokenizer.get("add_prefix_space"):
        unsupported.append("pre_tokenizer")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(f"unsupported in a tokenizer file: {', '.join(unsupported)}")
