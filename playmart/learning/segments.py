"""Segment listeners by running k-means on their genre distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playmart.analytics.genres import TrackGenres
from playmart.operators.joins import skew_aware_join
from playmart.operators.keys import assign_ordered_keys
from playmart.operators.ranking import filter_not_null
from playmart.sources.scratch import materialize


def cluster_listeners_by_genre(
    sessions: DataFrame, track_genres: TrackGenres, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return the genre count and segment of each listener who played at least one genre."""
    features = materialize(build_genre_share_vectors(sessions, track_genres))
    if features.isEmpty():
        return features.select("user_id", "genres", F.lit(0).alias("segment"))
    model = KMeans(
        k=num_segments, seed=seed, featuresCol="mix", predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("mix")


def build_genre_share_vectors(
    sessions: DataFrame, track_genres: TrackGenres
) -> DataFrame:
    """Build a sparse vector of each listener's play shares, with one dimension per genre."""
    genre_names = track_genres.genres.select("genre_name").distinct()
    genre_index = assign_ordered_keys(genre_names, "genre", ["genre_name"], after=-1)
    genres = materialize(
        skew_aware_join(track_genres.genres, genre_index, "genre_name").select(
            "lineup", "genre"
        )
    )
    plays = filter_not_null(sessions, "user_id").select(
        "session_id", "user_id", "track_id"
    )
    per_lineup = (
        skew_aware_join(plays, track_genres.lineups, "track_id")
        .groupBy("user_id", "lineup")
        .count()
    )
    per_genre = (
        skew_aware_join(per_lineup, genres, "lineup")
        .groupBy("user_id", F.col("genre").cast("int").alias("place"))
        .agg(F.sum("count").alias("plays"))
    )
    per_user = per_genre.groupBy("user_id").agg(
        F.count("*").alias("genres"),
        F.sum("plays").alias("plays"),
        F.sort_array(F.collect_list(F.struct("place", "plays"))).alias("places"),
    )
    shares = F.transform(
        "places.plays", lambda genre_plays: genre_plays / F.col("plays")
    )
    share_vector = _sparse_vector(genre_index.count(), F.col("places.place"), shares)
    return per_user.select("user_id", "genres", share_vector.alias("mix"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, avoiding a Python UDF since Spark has no built-in."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]
