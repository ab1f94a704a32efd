import json
import os
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import bpe, queries
from playmart.llm.corpus import read_table
from tests.helpers import sort_rows, rows
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "́",
    "'s",
    "'LL",
    "Σ",
    "İ",
    "12",
    "aaa",
    "The",
    "!",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", ".", ",", "'", "s"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=5)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(str(path))


def reference_encode_decode(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


@settings(max_examples=600, deadline=None, database=None)
@given(text=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(both, text):
    vocabulary, tokenizer = both
    token_ids = vocabulary.encoder()(text).tolist()
    assert (token_ids, vocabulary.decode(token_ids)) == reference_encode_decode(
        tokenizer, text
    )


def test_merges_apply_in_rank_order_and_skip_stale_entries():
    merges = bpe.MergeTable(
        [(2, 3, 10), (1, 2, 11), (1, 1, 12), (12, 10, 13)], tokens=14
    )
    assert merges.apply([1, 2, 3]) == [1, 10]
    assert merges.apply([1, 1, 1]) == [12, 1]
    assert merges.apply([1, 1, 2, 3]) == [13]
    assert merges.apply([]) == []


def test_encoding_matches_reference_with_long_word_and_full_cache(both, monkeypatch):
    vocabulary, tokenizer = both
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 500)
    text = "thing" * 40_000 + " the same words and the same words again"
    assert (
        vocabulary.encoder()(text).tolist()
        == reference_encode_decode(tokenizer, text)[0]
    )


def test_handles_edge_case_rows_and_empty_input(spark, both):
    vocabulary, tokenizer = both
    result = bpe.round_trip_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), vocabulary
    )
    assert rows(result) == sort_rows(
        (doc_id, *reference_encode_decode(tokenizer, text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert bpe.encode_documents(create_documents_df(spark, []), vocabulary).isEmpty()


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = bpe.Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), vocabulary
    )
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 10**9])], encoded_df.schema
    )
    decoded_df = bpe.decode_documents(encoded_df.union(invalid_df), vocabulary)
    assert rows(decoded_df) == sort_rows(
        [(1, ""), (2, ""), *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    )
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Vocabulary(tmp_path / "other.json")


def test_corpus_token_digests_match_reference(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )

    def compute_digests(text: str) -> tuple:
        token_ids, decoded = reference_encode_decode(tokenizer, text)
        hash_inputs = (" ".join(map(str, token_ids)), decoded)
        return len(token_ids), *(
            sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    documents = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    assert rows(queries.token_digests(spark, corpus_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in documents
    ]
