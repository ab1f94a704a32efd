from random import Random

import pytest
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.corpus import sample_by_hash, read_table
from playmart.llm.quality import score_quality, extract_site_levels
from tests.helpers import sort_rows, rows
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_prose

SCHEMA = "doc_id long, text string, url string"


def score(spark, input_rows, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return score_quality(
        create_documents_df(spark, input_rows, SCHEMA),
        labels_df,
        *extract_site_levels(F.col("url")),
    )


def test_quality_predictions_are_accurate_on_holdout_set(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    holdout_df = queries.quality_scores(spark, corpus_dir).filter("held_out")
    by_prediction = holdout_df.join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    ).groupBy("predicted")
    positive_rate = dict(by_prediction.agg(F.avg("quality")).collect())
    assert positive_rate[1] > 0.93 and positive_rate[0] < 0.1


def test_identical_texts_are_scored_by_smoothed_site_prior(spark, large_plans):
    # Synthetic sites, mapped to (labelled document count, fraction labelled high quality).
    sites = {f"good{n}.test/a/": (40, 0.9) for n in range(6)}
    sites |= {f"spam{n}.test/a/": (40, 0.1) for n in range(3)}
    sites |= {"good0.test/ads/": (40, 0.1), "sparse.test/a/": (1, 0.0)}
    sites |= {"spam0.test/new/": (0, 0), "new.test/a/": (0, 0)}
    text, input_rows, labels = generate_prose(Random(0), 8), [], []
    for site_index, (site, (n_labelled, positive_rate)) in enumerate(sites.items()):
        input_rows += [
            (site_index * 100 + n, text, f"https://{site}{n}")
            for n in range(n_labelled + 1)
        ]
        labels += [
            (site_index * 100 + n + 1, int(n < n_labelled * positive_rate))
            for n in range(n_labelled)
        ]
    unlabelled = rows(
        score(spark, input_rows, labels).filter("doc_id % 100 = 0"), "doc_id", "score"
    )
    scores = {site: value for site, (_, value) in zip(sites, unlabelled)}
    assert scores["good0.test/a/"] > 0.8 and scores["spam0.test/a/"] < 0.2
    assert scores["good0.test/ads/"] < 0.3 and scores["spam0.test/new/"] < 0.3
    assert (
        scores["spam0.test/a/"] + 0.1 < scores["sparse.test/a/"] < scores["new.test/a/"]
    )
    assert scores["new.test/a/"] == pytest.approx(
        sum(label for _, label in labels) / 401, abs=0.03
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(9004, 1), (9004, 0), (9005, None), (None, 0), (9006, 1), (77, 0)]],
    ids=["none", "odd"],
)
def test_score_quality_handles_edge_case_rows_and_labels(spark, labels):
    result_df = score(spark, [(*row, None) for row in EDGE_CASE_ROWS], labels)
    assert rows(result_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    for doc_id, probability, is_kept in rows(result_df, "doc_id", "score", "kept"):
        if doc_id in (9001, 9002, 9003):
            assert (probability, is_kept) == (0, False)
        else:
            assert (
                0 < probability < 1 if labels else (probability, is_kept) == (0.5, True)
            )


def test_sample_by_hash_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = rows(sample_by_hash(ids_df, 200))
    assert 150 < len(sample) <= 200
    assert rows(sample_by_hash(ids_df.repartition(3), 200)) == sample
    assert sample_by_hash(ids_df, 5000).count() == 5000
