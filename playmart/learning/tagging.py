"""Suggest genres for untagged artists, whose plays are otherwise excluded from genre reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import top_n_per_group
from playmart.sources.scratch import materialize


def suggest_genres(
    listeners: DataFrame, artist_genres: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the most likely genres for each untagged artist, based on what its listeners play.

    ``listeners`` holds distinct (artist, user) pairs. Each listener has one vote, split across the
    tagged artists they play; popular artists are less informative and are down-weighted.
    ``score`` is the fraction of votes that went to artists in the genre, and ``voters`` is the
    number of the artist's listeners who played at least one tagged artist.
    """
    listeners = materialize(listeners)
    artist_weights = listeners.groupBy("artist_id").agg(
        (1 / F.sqrt(F.count("*"))).alias("weight")
    )
    tagged_weights = materialize(
        artist_weights.join(artist_genres, "artist_id", "left_semi")
    )
    tagged = skew_aware_join(listeners, tagged_weights, "artist_id")
    user_totals = tagged.groupBy("user_id").agg(F.sum("weight").alias("total"))
    untagged = skew_aware_join(listeners, tagged_weights, "artist_id", "left_anti")
    voters = materialize(skew_aware_join(untagged, user_totals, "user_id"))

    user_genre_weights = (
        skew_aware_join(tagged, artist_genres, "artist_id")
        .groupBy("user_id", "genre_id")
        .agg(F.sum("weight").alias("weight"))
    )
    votes = (
        skew_aware_join(user_genre_weights, voters, "user_id")
        .groupBy("artist_id", "genre_id")
        .agg(F.expr("sum(weight / total) AS votes"))
    )
    # Round so that ties are broken by genre name rather than by floating-point summation order.
    top_genres = top_n_per_group(
        votes, ["artist_id"], [F.round("votes", 6).desc(), "genre_id"], top_n
    )
    voter_counts = voters.groupBy("artist_id").agg(F.count("*").alias("voters"))
    return top_genres.join(voter_counts, "artist_id").selectExpr(
        "artist_id",
        "position",
        "genre_id AS genre_name",
        "least(round(votes, 6) / voters, 1D) AS score",
        "voters",
    )
