from playmart.schemas.warehouse import FACT_TRACK_ENGAGEMENT
from playmart.warehouse.dimensions import refresh_devices
from playmart.warehouse.engagement import (
    AGE_COLUMN,
    recompute_engagement,
    summarize_refresh,
)
from tests.helpers import rows
from tests.volume.plays import FEBRUARY, JANUARY, SCALE_FACTOR, ONE_PASS_LIMIT, plays


def test_late_sessions_do_not_shuffle_unaffected_groups_in_same_partition(
    spark, tables, shuffled
):
    initial_df = plays(spark)
    late_df = plays(spark, SCALE_FACTOR - 20, SCALE_FACTOR + 10, FEBRUARY)
    track_ages = plays(spark, end=SCALE_FACTOR + 10).selectExpr(
        "track_id", f"4 AS {AGE_COLUMN}"
    )
    refresh_devices(tables, initial_df)
    recompute_engagement(tables, initial_df, initial_df, JANUARY, track_ages)
    shuffle_bytes = shuffled(
        recompute_engagement,
        tables,
        initial_df.union(late_df),
        late_df,
        FEBRUARY,
        track_ages,
    )
    # The track ages account for one shuffle.
    assert shuffle_bytes < 2 * ONE_PASS_LIMIT
    assert rows(summarize_refresh(tables, FEBRUARY)) == [
        (FEBRUARY, 10, 20, SCALE_FACTOR - 20, SCALE_FACTOR + 30)
    ]
    assert rows(
        tables[FACT_TRACK_ENGAGEMENT].read().select("unique_users").distinct()
    ) == [(1,)]
