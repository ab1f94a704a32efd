from itertools import zip_longest
from random import Random

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import hamming, queries
from playmart.llm.corpus import read_table
from tests.helpers import rows
from tests.llm.samples import create_documents_df

SCHEMA = "id long, code array<int>"


def brute_force(query_rows: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    def hamming_distance(a: list[int], b: list[int]) -> int:
        return sum((x ^ y).bit_count() for x, y in zip_longest(a, b, fillvalue=0))

    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, query_code in query_rows
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (hamming_distance(query_code, code), code_id)
                for code_id, code in corpus
            )[:k],
            1,
        )
    ]


def test_nearest_embeddings_match_brute_force(spark, corpus_dir):
    vectors = rows(read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding")
    codes = [
        (vec_id, np.packbits(np.array(vector) > 0).tolist())
        for vec_id, vector in vectors
    ]
    expected = brute_force([row for row in codes if row[0] % 50 == 0], codes, 10)
    assert rows(queries.nearest_embeddings(spark, corpus_dir)) == expected


def test_sharded_search_handles_ties_and_skew_in_few_rounds(
    spark, monkeypatch, large_plans
):
    rng = Random(5)
    radii = []
    search_round = hamming._search_round
    centroids = [[rng.getrandbits(16) for _ in range(3)] for _ in range(12)]
    corpus = [
        (
            code_id,
            [
                chunk ^ (code_id % 3 > 0) << rng.randrange(16)
                for chunk in centroids[code_id % 3 and code_id % 11]
            ],
        )
        for code_id in range(900)
    ]
    monkeypatch.setattr(hamming, "_SHARD_ROWS", 200)
    monkeypatch.setattr(hamming, "_BLOCK_QUERIES", 25)
    monkeypatch.setattr(
        hamming,
        "_search_round",
        lambda *args: radii.append(args[5]) or search_round(*args),
    )
    input_dfs = (
        create_documents_df(spark, records, SCHEMA)
        for records in (corpus[::13], corpus)
    )
    assert rows(hamming.find_nearest_codes(*input_dfs, k=7)) == brute_force(
        corpus[::13], corpus, 7
    )
    assert radii in ([0, 1], [0, 1, 2])


def test_handles_edge_case_rows_and_fewer_than_k_codes(spark):
    valid_rows = [(1, [1, 0, 0, 0]), (2, [0, 3]), (3, [7])]
    input_rows = [valid_rows[0], valid_rows[0], (2, [None, 3]), valid_rows[2], (3, [9])]
    input_rows += [(None, [1]), (4, None), (5, [])]
    codes_df = create_documents_df(spark, input_rows, SCHEMA)
    empty_df = create_documents_df(spark, [], SCHEMA)
    assert rows(hamming.find_nearest_codes(codes_df, codes_df)) == brute_force(
        valid_rows, valid_rows, 10
    )
    assert hamming.find_nearest_codes(codes_df, empty_df).isEmpty()
    assert hamming.find_nearest_codes(empty_df, codes_df).isEmpty()


def test_binarize_embedding_sets_bits_for_positive_values(spark):
    vectors = [
        (1, [1.0, -1.0, 0.0, None, float("nan")]),
        (2, [0.5] * 17),
        (3, []),
        (4, None),
    ]
    df = spark.createDataFrame(vectors, "id int, vector array<float>")
    codes = rows(df.select("id", hamming.binarize_embedding(F.col("vector"))))
    assert codes == [(1, [0x8000]), (2, [0xFFFF, 0x8000]), (3, None), (4, None)]
