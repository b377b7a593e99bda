"""Jobs that learn from who played what: similar tracks, recommendations, retention."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators import records as R
from tally.operators.ordering import top_k_per_group
from tally.operators.overlap import most_similar
from tally.plans.hashtags import utc_day
from tally.session import work_root

#: What a track's score has for taste when the user shows none for it.
LEAST_TASTE = 0.05
#: Up to so many tracks, their learned features go to every task; more are joined by a shuffle.
SENT_TRACKS = 1_000_000


def similar_tracks(log: DataFrame, k: int = 10) -> DataFrame:
    """``(track_id, rank, similar_id, shared, similarity)``: the ``k`` tracks whose listeners
    overlap most with a track's own, as a share of the listeners of either."""
    sets = R.valid_listens(log).select(F.col("track_id").alias("set"), F.col("user_id").alias("member")).distinct()
    return most_similar(sets, k).select(
        F.col("set").alias("track_id"), "rank", F.col("similar").alias("similar_id"), "shared", "similarity"
    )


def listener_retention(log: DataFrame) -> DataFrame:
    """``(track_id, listeners, returned)``: distinct listeners of a track, and those who played
    it on at least two UTC days of arrival."""
    plays = R.valid_listens(log, keep=[utc_day("received_at").alias("day")])
    per_user = plays.groupBy("track_id", "user_id").agg((F.min("day") < F.max("day")).alias("again"))
    return per_user.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.count_if("again").alias("returned")
    )


def recommend_tracks(plays: DataFrame, k: int = 10, rank: int = 16, iterations: int = 8, popular: int = 200, seed: int = 7) -> DataFrame:
    """``(user_id, rank, track_id, score)``: ``k`` tracks for every user that the user hasn't played.

    ``plays`` holds one row per play, ``(user_id, track_id)``. Tastes are learned by
    factorising the plays as implicit feedback, repeated plays counting for more. A
    track's score is its number of listeners times the user's taste for it, over a small
    constant: where the plays show no tastes, that leaves the order of popularity.

    A user is not scored against every track but against the tracks most similar to
    those played and the ``popular`` ones most listened to, so the work grows with the
    plays. Only a user who has played nearly all of these gets fewer than ``k`` tracks.
    """
    work_root(plays.sparkSession)
    counts = plays.groupBy("user_id", "track_id").agg(F.log1p(F.count(F.lit(1))).cast("float").alias("rating")).checkpoint()
    model = ALS(
        rank=rank, maxIter=iterations, implicitPrefs=True, alpha=10.0, regParam=1.0, seed=seed,
        userCol="user_id", itemCol="track_id", ratingCol="rating",
    ).fit(counts)

    similar = most_similar(counts.select(F.col("track_id").alias("set"), F.col("user_id").alias("member")), k)
    near = similar.groupBy(F.col("set").alias("track_id")).agg(F.collect_list("similar").alias("near"))
    listeners = counts.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
    # a list of fixed length, whatever the number of tracks
    top = listeners.orderBy(F.desc("listeners"), "track_id").limit(popular).agg(F.collect_list("track_id").alias("top"))

    # A play travels to its user with the list of similar tracks. Candidates are made, scored and ranked where the user is.
    plays_near = counts.select("user_id", "track_id").join(near, "track_id", "left").repartition("user_id")
    per_user = plays_near.groupBy("user_id").agg(F.collect_list("track_id").alias("played"), F.flatten(F.collect_list("near")).alias("near"))
    unplayed = F.array_except(F.concat("near", "top"), "played")
    users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("user"))
    candidates = per_user.join(F.broadcast(top)).select("user_id", unplayed.alias("tracks")).join(users, "user_id")
    candidates = candidates.select("user_id", "user", F.explode("tracks").alias("track_id"))

    tracks = listeners.join(model.itemFactors.select(F.col("id").alias("track_id"), F.col("features").alias("track")), "track_id")
    if model.itemFactors.count() <= SENT_TRACKS:
        tracks = F.broadcast(tracks)
    products = F.zip_with("user", "track", lambda x, y: (x * y).cast("double"))
    taste = F.greatest(F.aggregate(products, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    scored = candidates.join(tracks, "track_id").select(
        "user_id", "track_id", (F.col("listeners") * (taste + LEAST_TASTE)).alias("score")
    )
    best = top_k_per_group(scored, ["user_id"], [F.desc("score"), F.asc("track_id")], k)
    return best.select("user_id", "rank", "track_id", "score")
