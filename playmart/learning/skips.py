"""Predict which plays will be skipped."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.charts import SKIP_THRESHOLD_SECONDS
from playmart.functions.dates import truncate_to_day
from playmart.learning.logistic import fit_logistic_regression
from playmart.operators.joins import skew_aware_join
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize

FEATURE_COLUMNS = ("user_id", "track_id", "device")
# Pseudo-count used to smooth each skip rate toward the global rate.
PRIOR_PLAYS = 15


def score_skips(sessions: DataFrame, cutoff: date) -> DataFrame:
    """Return the skip label and predicted probability for each session on or after ``cutoff``.

    Features are the user, track and device skip rates before the cutoff. They use leave-one-out
    target encoding, since rare tracks would otherwise leak their labels into training.
    Durations on or after the cutoff are used only to populate the ``skipped`` column.
    """
    plays = materialize(
        sessions.filter(
            "start_session_time IS NOT NULL AND listen_duration >= 0"
        ).select(
            "session_id",
            *FEATURE_COLUMNS,
            (F.col("listen_duration") < SKIP_THRESHOLD_SECONDS).alias("skipped"),
            (truncate_to_day("start_session_time") < F.lit(cutoff)).alias("known"),
        )
    )
    train_df = plays.filter("known")
    count_aggs = (
        F.count_if("skipped").alias("skips"),
        F.count_if(~F.col("skipped")).alias("stays"),
    )
    (total_skips, total_non_skips), *feature_counts = run_concurrently(
        plays.sparkSession,
        [
            train_df.agg(*count_aggs).first,
            *(
                partial(materialize, train_df.groupBy(feature).agg(*count_aggs))
                for feature in FEATURE_COLUMNS
            ),
        ],
    )
    prior_skips = PRIOR_PLAYS * (total_skips + 1) / (total_skips + total_non_skips + 2)
    other_skips = F.expr("coalesce(skips - int(known AND skipped), 0)")
    other_non_skips = F.expr("coalesce(stays - int(known AND NOT skipped), 0)")
    log_odds = F.log(
        (other_skips + prior_skips) / (other_non_skips + (PRIOR_PLAYS - prior_skips))
    )
    for feature, counts in zip(FEATURE_COLUMNS, feature_counts):
        encoded = skew_aware_join(plays, counts, feature, "left").withColumn(
            feature, log_odds
        )
        plays = encoded.drop("skips", "stays")

    probability = fit_logistic_regression(
        plays.filter("known"), FEATURE_COLUMNS, "skipped"
    )
    test_df = plays.filter("NOT known")
    return test_df.select(
        "session_id", "skipped", probability.alias("skip_probability")
    )
