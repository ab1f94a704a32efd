from playmart.analytics.genres import TrackGenres, aggregate_genres_by_demographic
from tests.helpers import rows
from tests.volume.plays import SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_plays_are_not_shuffled_once_per_genre(spark, shuffled):
    swapped_columns = ("user_id AS track_id", "track_id AS user_id")
    sessions = plays(spark).selectExpr("* EXCEPT (user_id, track_id)", *swapped_columns)
    users = sessions.selectExpr(
        "user_id", "'F' AS gender", "DATE '1990-06-01' AS birthdate"
    )
    track_genres = TrackGenres(
        spark.range(100).selectExpr("'u' || id AS track_id", "'a' || id % 2 AS lineup"),
        spark.range(20).selectExpr(
            "'a' || id % 2 AS lineup", "'g' || id div 2 AS genre_name"
        ),
    )

    def check_report():
        expected = [
            (f"g{genre}", "F", 30, SCALE_FACTOR, SCALE_FACTOR, 10 * SCALE_FACTOR)
            for genre in range(10)
        ]
        assert (
            rows(aggregate_genres_by_demographic(sessions, users, track_genres))
            == expected
        )

    assert shuffled(check_report) < 4 * ONE_PASS_LIMIT
