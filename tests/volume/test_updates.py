from playmart.normalized.entities import store
from playmart.schemas.normalized import SESSIONS
from playmart.schemas.warehouse import FACT_TRACK_ENGAGEMENT
from tests.helpers import rows
from tests.volume.plays import FEBRUARY, SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_upsert_shuffles_only_resent_sessions(spark, tables, shuffled):
    table = tables[SESSIONS]
    store(table, plays(spark), "update")
    batch_df = plays(spark, SCALE_FACTOR - 100, 2 * SCALE_FACTOR, FEBRUARY, duration=20)
    assert shuffled(store, table, batch_df, "update") < ONE_PASS_LIMIT
    duration_counts_df = table.read().groupBy("listen_duration").count()
    assert rows(duration_counts_df) == [
        (10, SCALE_FACTOR - 100),
        (20, SCALE_FACTOR + 100),
    ]
