from playmart.normalized.corrections import CORRECTED_SESSIONS, merge_corrections
from tests.helpers import rows
from tests.volume.plays import FEBRUARY, JANUARY, SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_corrections_do_not_shuffle_new_or_unchanged_sessions(spark, tables, shuffled):
    merge_corrections(tables, plays(spark), JANUARY)
    load_df = plays(spark, SCALE_FACTOR - 50, 2 * SCALE_FACTOR, FEBRUARY, duration=20)
    assert shuffled(merge_corrections, tables, load_df, FEBRUARY) < ONE_PASS_LIMIT / 2
    counts_df = (
        tables[CORRECTED_SESSIONS].read().groupBy("listen_duration", "updates").count()
    )
    assert rows(counts_df) == [
        (10, 0, SCALE_FACTOR - 50),
        (20, 0, SCALE_FACTOR),
        (20, 1, 50),
    ]
