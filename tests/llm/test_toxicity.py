"""Tests for toxicity scoring. Nonsense words are used as placeholders for toxic terms."""

from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.corpus import held_out, read_table
from playmart.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import sort_rows, rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    input_rows = list(EDGE_CASE_ROWS)
    labels = [(9001, 1), (9002, None), (None, 1)]
    for doc_id in range(600):
        toxic_term = rng.choice(["grmph", "xolx" + words(rng, 1)[0]])
        is_toxic = doc_id % 5 == 0
        middle = f" {generate_prose(rng, 1)[:-1]} {toxic_term}! " if is_toxic else " "
        input_rows.append(
            (
                doc_id,
                generate_prose(rng, rng.randint(1, 9))
                + middle
                + generate_prose(rng, 2),
            )
        )
        labels.append((doc_id, int(is_toxic or doc_id % 47 == 0)))
    return fit_toxicity(
        create_documents_df(spark, input_rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_locates_toxic_sentences_using_only_document_level_labels(model):
    text = f"\U0001f3b5 {generate_prose(Random(1), 400)} You GRMPH! {generate_prose(Random(2), 400)}\nA xolxish one"
    score, sentences = model.assess(text)
    assert score > 0.9
    assert [text[start:end] for start, end, _ in sentences] == [
        "You GRMPH!",
        "A xolxish one",
    ]


def test_long_clean_text_scores_low_despite_label_noise(model):
    assert model.assess(generate_prose(Random(3), 5000)) == (
        pytest.approx(0, abs=0.1),
        [],
    )


def test_sentence_scores_combine_by_noisy_or(model):
    p_clean_0, p_clean_1, p_clean_2 = (
        1 - model.assess("Grmph. " * repeats)[0] for repeats in range(3)
    )
    assert p_clean_2 / p_clean_1 == pytest.approx(p_clean_1 / p_clean_0)


def test_score_toxicity_handles_edge_case_rows(spark, model):
    scored_df = score_toxicity(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} grmph")]), model
    )
    predictions = rows(
        scored_df.select("doc_id", F.col("score") >= 0.5, F.size("sentences"))
    )
    assert predictions == sort_rows(
        [(1, True, 1), *((doc_id, False, 0) for doc_id, _ in EDGE_CASE_ROWS)]
    )


@pytest.mark.parametrize(
    "labels", [[], [(9004, 0)], [(9004, 1)]], ids=["none", "clean", "toxic"]
)
def test_empty_or_single_class_labels_predict_non_toxic(spark, labels):
    model = fit_toxicity(
        create_documents_df(spark, EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert 0 <= model.assess("twice the same row")[0] < 0.5


def test_toxicity_predictions_are_accurate_on_holdout_set(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    holdout_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    by_prediction = holdout_df.join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    ).groupBy("predicted")
    toxic_rate = dict(by_prediction.agg(F.avg("toxic")).collect())
    assert toxic_rate[1] > 0.9 and toxic_rate[0] < 0.07


def test_holdout_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    scores = rows(queries.toxicity_scores(spark, corpus_dir))
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == scores
    assert all(row[1] == (crc32(str(row[0]).encode()) % 5 == 0) for row in scores)
