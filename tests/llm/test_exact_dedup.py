import re
from collections import defaultdict
from hashlib import sha256
from random import Random

from playmart.llm.exact_dedup import find_exact_duplicates
from tests.helpers import sort_rows, rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df


def brute_force(documents: list[tuple]) -> list[tuple]:
    groups, result = defaultdict(list), []
    for doc_id, text in documents:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        digest = sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            result.append((doc_id, members[0][0], len(members), rank == 0, digest))
    return sort_rows(result)


def test_distinguishes_texts_when_all_hashes_collide(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("aaé \n", k=rng.randrange(14))) for _ in range(400)]
    documents = list(enumerate(texts))
    result = find_exact_duplicates(
        create_documents_df(spark, documents), block_bytes=3, buckets=1
    )
    assert rows(result.drop("document")) == brute_force(documents)


def test_handles_edge_case_rows_and_skewed_group(spark, large_plans):
    documents = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "the same " + " " * (doc_id % 3) + "again")
            for doc_id in range(600)
        ),
        (700, LONG_TEXT.replace(" ", "\n")),
        (701, LONG_TEXT + "x"),
        (702, "a text without an id"),
        (703, "A text without an id"),
    ]
    result = find_exact_duplicates(
        create_documents_df(spark, documents), block_bytes=50_000
    )
    assert rows(result.drop("document")) == brute_force(documents)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
