import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.definitions import get_query_sql
from playmart.llm import queries
from playmart.llm.corpus import read_table
from tests.helpers import assert_matches_sql

TABLES = ("documents", "labels", "pages", "embeddings")
QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "corpus_dir"]
]


@pytest.mark.parametrize("query", [query for query in QUERIES if get_query_sql(query)])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, get_query_sql(query))


def test_empty_corpus_returns_empty_results(spark, corpus_dir, tmp_path):
    for name in TABLES:
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor(5) as pool:
        counts = list(
            pool.map(lambda query: query(spark, str(tmp_path)).count(), QUERIES)
        )
    assert counts == [0] * 10
