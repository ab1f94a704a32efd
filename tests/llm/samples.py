"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document row kept score size block bucket name value position label host path blob key "
    "node group digest taken start before identity tokens token_ids _salt a.b"
).split()

LONG_TEXT = " ".join(f"w{i}" for i in range(60_000))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "and two texts"),
    (None, "a text without an id"),
    (9006, "Ünḯcode \U0001f3b5 ΟΔΟΣ İ \x00 \x1c"),
    (9007, LONG_TEXT),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

    def index_to_word(index: int) -> str:
        return syllables[index % 15] + (
            index_to_word(index // 15) if index >= 15 else ""
        )

    return [index_to_word(rng.randrange(vocab_size)) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(5, 14))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + "." + rng.choice("  \n") for sentence in sentences
    ).strip()
