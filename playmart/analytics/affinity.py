"""Artist and listener similarity, collaboration groups and community detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.clustering import co_cluster
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_aware_join, join_and_aggregate
from playmart.operators.neighbours import find_nearest_sets
from playmart.operators.ranking import filter_not_null
from playmart.operators.similarity import find_similar_sets
from playmart.sources.scratch import materialized


def get_artist_listeners(sessions: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Return distinct (artist, user) pairs where the user played any of the artist's tracks."""
    plays = filter_not_null(sessions, "user_id", "track_id").select(
        "user_id", "track_id"
    )
    artist_plays = join_and_aggregate(
        plays, track_artists, "track_id", lambda df: df.distinct()
    )
    return artist_plays.select("artist_id", "user_id").distinct()


def find_similar_artists(
    artist_listeners: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's top N similar artists by Jaccard similarity of their listener sets."""
    audiences = artist_listeners.selectExpr("artist_id AS owner", "user_id AS element")
    return find_nearest_sets(audiences, top_n, min_shared).toDF(
        "artist_id", "position", "similar_artist_id", "shared_listeners", "similarity"
    )


def find_similar_listeners(
    sessions: DataFrame, threshold: Fraction = Fraction(1, 2), min_tracks: int = 10
) -> DataFrame:
    """Return user pairs whose sets of played tracks meet the Jaccard similarity threshold."""
    user_tracks = filter_not_null(sessions, "user_id", "track_id").selectExpr(
        "user_id AS owner", "track_id AS element"
    )
    pairs = find_similar_sets(user_tracks.distinct(), threshold, min_tracks)
    return pairs.toDF("user_a", "user_b", "shared_tracks", "similarity")


def find_collaboration_groups(catalog: DataFrame) -> DataFrame:
    """Group the catalog's artists into connected components based on shared tracks or albums.

    Each artist on a track or album is linked only to its lowest artist ID. This yields the same
    components as linking every pair, with far fewer edges.
    """
    credits = filter_not_null(catalog, "track_id", "artist_id")
    artist_works = credits.selectExpr(
        "artist_id AS a",
        "stack(2, 'track', track_id, 'album', album_id) AS (kind, work)",
    )
    artist_works = filter_not_null(artist_works, "work").distinct()
    hubs = artist_works.groupBy("kind", "work").agg(
        F.min("a").alias("b"), F.count("*").alias("artists")
    )
    edges = skew_aware_join(
        artist_works, hubs.filter("artists > 1"), ["kind", "work"]
    ).select("a", "b")
    nodes = credits.selectExpr("artist_id AS node").distinct()
    return connected_components(nodes, edges).toDF(
        "artist_id", "group_id", "group_size"
    )


def detect_audience_communities(
    artist_listeners: DataFrame, passes: int = 3, refinements: int = 5
) -> DataFrame:
    """Assign each played artist to a community by co-clustering artists and their listeners.

    A community's ID is its lowest artist ID. The number of communities is inferred from the data.
    """
    with materialized(artist_listeners) as edges:
        assignments = co_cluster(edges, "artist_id", "user_id", passes, refinements)
    communities = assignments.groupBy("group").agg(
        F.min("artist_id").alias("community_id"), F.count("*").alias("community_size")
    )
    labeled = skew_aware_join(assignments, communities, "group")
    return labeled.selectExpr(
        "artist_id", "community_id", "community_size", "degree AS listeners"
    )
