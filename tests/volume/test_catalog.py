from playmart.schemas.warehouse import DIM_TRACK
from playmart.warehouse import dimensions
from tests.helpers import rows
from tests.volume.plays import SCALE_FACTOR, ONE_PASS_LIMIT, plays


def build_catalog(spark, popularity_expr="1"):
    tracks = plays(spark).selectExpr(
        "track_id",
        "'Song' AS song_title",
        f"{popularity_expr} AS popularity",
        "9 AS duration_ms",
    )
    return {
        "tracks": tracks,
        "track_albums": plays(spark).selectExpr("track_id", "'al1' AS album_id"),
        "albums": spark.sql("SELECT 'al1' AS album_id"),
    }


def test_dimension_update_does_not_reshuffle_unchanged_rows(spark, tables, shuffled):
    dimensions.refresh_dimension(tables, DIM_TRACK, build_catalog(spark))
    updated_catalog = build_catalog(spark, "if(session_id < 1000, 2, 1)")
    # Change detection needs one shuffle each for tracks, track albums and the stored rows.
    assert (
        shuffled(dimensions.refresh_dimension, tables, DIM_TRACK, updated_catalog)
        < 4 * ONE_PASS_LIMIT
    )
    stored = tables[DIM_TRACK].read()
    assert rows(stored.groupBy("popularity").count()) == [
        (1, SCALE_FACTOR - 1000),
        (2, 1000),
    ]


def test_refresh_steps_reuse_one_catalog_shuffle(spark, shuffled):
    with dimensions.shared_catalog(build_catalog(spark)) as source:
        assert dimensions.dimension_rows(DIM_TRACK, source).count() == SCALE_FACTOR
        assert (
            shuffled(dimensions.select_primary_albums(source).count)
            < ONE_PASS_LIMIT / 100
        )
    assert not source["tracks"].is_cached
