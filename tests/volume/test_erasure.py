from playmart.plans.erasure import erase_users
from playmart.schemas.normalized import SESSIONS
from tests.volume.plays import FEBRUARY, SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_erasure_copies_other_users_sessions_without_shuffling(spark, tables, shuffled):
    sessions = plays(spark).drop("device")
    tables[SESSIONS].append(
        sessions.withColumn("session_id", sessions.session_id * 2**19)
    )
    users_to_erase = spark.sql("SELECT 'u7' AS user_id")
    assert (
        shuffled(erase_users, spark, tables.path, tables.path, users_to_erase, FEBRUARY)
        < ONE_PASS_LIMIT / 4
    )
    remaining_df = tables[SESSIONS].read()
    assert (
        remaining_df.count() == SCALE_FACTOR - SCALE_FACTOR // 100
        and remaining_df.filter("user_id = 'u7'").isEmpty()
    )
