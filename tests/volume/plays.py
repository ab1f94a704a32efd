"""Synthetic test sessions. Long, high-entropy track IDs make every shuffle measurable."""

from datetime import datetime

from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.schemas import normalized

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 20) for month in (1, 2, 3))
SCALE_FACTOR = 10_000

# Lower bound on the bytes written by one shuffle of SCALE_FACTOR sessions.
ONE_PASS_LIMIT = SCALE_FACTOR * 128


def plays(spark, start=0, end=SCALE_FACTOR, loaded_at=JANUARY, duration=10):
    """Generate sessions for 100 users over five days, with a distinct track per session."""
    return spark.range(start, end, numPartitions=2).select(
        F.expr("id AS session_id"),
        F.expr("'u' || id % 100 AS user_id"),
        F.expr(
            "make_timestamp_ntz(2024, 1, 1 + id % 7 % 5, 0, 0, 0) AS start_session_time"
        ),
        F.expr("'tv' AS device"),
        F.expr("sha2(string(id), 512) AS track_id"),
        F.lit(duration).alias("listen_duration"),
        F.expr("1L AS location_id"),
        timestamp_literal(loaded_at).alias("loaded_at"),
    )


def build_source(spark, sessions):
    users = [(f"u{i}", "ana", None, None, 1) for i in range(100)]
    return {
        "listening_sessions": sessions,
        "users": spark.createDataFrame(users, normalized.USERS.ddl),
        "locations": spark.createDataFrame([(1, "Chile")], normalized.LOCATIONS.ddl),
    }
