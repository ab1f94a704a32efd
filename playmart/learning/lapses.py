"""Predict listener churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import truncate_to_day
from playmart.learning.logistic import fit_logistic_regression
from playmart.operators.ranking import filter_not_null
from playmart.sources.scratch import materialize

# Per-user activity features as of a snapshot date; ``ago`` is 1 for the day before the snapshot.
_FEATURE_EXPRESSIONS = {
    "idle": "min(ago) FILTER (WHERE ago > 0)",
    "tenure": "max(ago)",
    "days": "count_if(ago > 0)",
    "recent_days": "count_if(ago BETWEEN 1 AND 14)",
    "monthly_days": "count_if(ago BETWEEN 1 AND 28)",
}


def score_churn_risk(
    sessions: DataFrame, cutoff: date, training_months: int = 3
) -> DataFrame:
    """Score each user active before ``cutoff`` by the probability of no plays in the next month.

    The model trains on earlier monthly snapshots whose labels are fully observed by the cutoff.
    Later sessions are used only to populate the ``lapsed`` column.
    """
    plays = filter_not_null(sessions, "user_id", "start_session_time")
    daily_counts = plays.groupBy(
        "user_id", truncate_to_day("start_session_time").alias("day")
    ).count()
    snapshot_date = F.add_months(F.lit(cutoff), -F.col("months_back"))
    label_window_end = F.add_months(F.lit(cutoff), 1 - F.col("months_back"))
    snapshots = (
        daily_counts.withColumn(
            "months_back", F.explode(F.lit(list(range(training_months + 1))))
        )
        .withColumn("ago", F.datediff(snapshot_date, "day"))
        .withColumn("in_time", F.col("day") < label_window_end)
    )
    features = snapshots.groupBy("user_id", "months_back").agg(
        F.expr("sum(count) FILTER (WHERE ago > 0) AS past_listens"),
        F.expr("NOT any(ago <= 0 AND in_time) AS lapsed"),
        *(
            F.expr(f"log1p({expr}) AS {name}")
            for name, expr in _FEATURE_EXPRESSIONS.items()
        ),
    )
    features = materialize(features.filter("past_listens > 0"))
    probability = fit_logistic_regression(
        features.filter("months_back > 0"), list(_FEATURE_EXPRESSIONS), "lapsed"
    )
    return features.filter("months_back = 0").select(
        "user_id", "past_listens", "lapsed", probability.alias("lapse_probability")
    )
