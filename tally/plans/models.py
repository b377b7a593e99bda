"""Learned and statistical jobs over posts: a lexicon-supervised sentiment
classifier, topic clusters of hashtags and hourly hashtag bursts.

All three stay distributed: features are hashed word counts built with Spark
aggregates (a hashtag's vector has at most ``dims`` entries, whatever the number
of posts carrying it), and training uses Spark ML's distributed optimisers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import text as T
from tally.operators import social as S
from tally.operators.ordering import top_k_per_group
from tally.plans import hashtags as H
from tally.session import new_work_dir, work_root

US_PER_HOUR = 3_600_000_000


def sentiment_classifier(
    posts: DataFrame,
    lexicon: DataFrame,
    holdout: float = 0.2,
    features: int = 1 << 16,
    max_iter: int = 30,
    seed: int = 7,
) -> tuple[DataFrame, dict]:
    """Train a logistic regression on lexicon-derived labels and score every line.

    A line is labelled 1 when its lexicon diff is positive and 0 when negative;
    lines scoring 0 stay unlabelled but are scored too. Features are TF-IDF of
    lower-cased space tokens hashed into ``features`` dimensions. Lines whose
    post id hashes into the ``holdout`` share are kept out of training and give
    the held-out accuracy.

    Returns ``(post_id, ingested_at, line_no, label, probability, prediction)``
    and a dict of training metrics.
    """
    lines = H.scored_lines(posts, lexicon)
    data = lines.select(
        "post_id",
        "ingested_at",
        "line_no",
        F.when(F.col("diff") > 0, 1.0).when(F.col("diff") < 0, 0.0).alias("label"),
        T.space_tokens(F.lower("line")).alias("tokens"),
        (F.pmod(F.xxhash64(F.lit(seed), "post_id"), F.lit(1000)) < F.lit(int(holdout * 1000))).alias("held_out"),
    )
    # Featurised once to the checkpoint folder: the IDF fit, every optimiser pass,
    # scoring and evaluation all read this frame instead of re-tokenising posts.
    work_root(posts.sparkSession)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features).transform(data).checkpoint()
    labelled = tf.where(F.col("label").isNotNull())
    train = labelled.where(~F.col("held_out"))
    idf = IDF(inputCol="tf", outputCol="features").fit(train)
    fitted = LogisticRegression(maxIter=max_iter, regParam=0.001, featuresCol="features").fit(idf.transform(train))
    iterations = fitted.summary.totalIterations
    # The model is stored with the job's output and scoring uses the stored copy,
    # which carries no training summary (and so no reference to the session).
    model_dir = new_work_dir(posts.sparkSession, "sentiment_model")
    fitted.write().save(model_dir)
    model = LogisticRegressionModel.load(model_dir)
    scored = model.transform(idf.transform(tf))
    out = scored.select(
        "post_id",
        "ingested_at",
        "line_no",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
        "held_out",
    )
    test = out.where(F.col("held_out") & F.col("label").isNotNull())
    acc = test.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")).first()
    metrics = {"heldout_accuracy": acc["a"], "heldout_lines": acc["n"], "iterations": iterations, "model_path": model_dir}
    return out.drop("held_out"), metrics


def hashtag_topic_clusters(
    posts: DataFrame, k: int = 12, dims: int = 256, top_terms: int = 5, seed: int = 11
) -> DataFrame:
    """Cluster hashtags by the words of the lines carrying them.

    Each hashtag's profile is the count of its lines' non-tag words hashed into
    ``dims`` buckets, aggregated per (hashtag, bucket) so a popular tag never
    gathers its words in one place. Profiles are L2-normalised and clustered
    with k-means (cosine-like); a tag without such words has an empty profile.
    Returns ``(hashtag, lines, cluster, cluster_terms)`` where
    ``cluster_terms`` are the most frequent words of the cluster.
    """
    lines = H.post_lines(posts, keep=())
    tagged = lines.select(S.distinct_line_tags("line").alias("tags"), T.space_tokens(F.lower("line")).alias("toks"))
    tagged = tagged.where(F.size("tags") > 0)
    words = F.filter("toks", lambda w: (w != "") & ~T.is_hashtag(w))
    pairs = tagged.select(F.explode("tags").alias("hashtag"), words.alias("w"))
    support = pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("lines"))
    # Word counts per tag, combined before any shuffle; profiles and cluster
    # terms are both built from this table rather than from raw occurrences.
    tag_words = (
        pairs.select("hashtag", F.explode("w").alias("word"))
        .groupBy("hashtag", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = tag_words.groupBy("hashtag", F.pmod(F.xxhash64("word"), F.lit(dims)).cast("int").alias("b")).agg(
        F.sum("n").cast("double").alias("n")
    )
    # At most ``dims`` entries per hashtag: a bounded per-group list.
    profile = cells.groupBy("hashtag").agg(F.map_from_entries(F.collect_list(F.struct("b", "n"))).alias("m"))
    dense = support.join(profile, "hashtag", "left").select(
        "hashtag",
        array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))).alias("raw"),
    )
    # Profiles are computed once and read back by every k-means pass.
    work_root(posts.sparkSession)
    vecs = Normalizer(inputCol="raw", outputCol="features").transform(dense).checkpoint()
    n_tags = vecs.count()
    if n_tags == 0:
        return support.select("hashtag", "lines", F.lit(None).cast("int").alias("cluster"),
                              F.lit(None).cast("array<string>").alias("cluster_terms"))
    model = KMeans(k=min(k, n_tags), seed=seed, featuresCol="features", predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs).select("hashtag", F.col("cluster").cast("int"))
    term_counts = tag_words.join(assigned, "hashtag").groupBy("cluster", "word").agg(F.sum("n").alias("n"))
    terms = (
        top_k_per_group(term_counts, ["cluster"], [F.desc("n"), F.asc("word")], top_terms)
        .groupBy("cluster")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda s: s["word"]).alias("cluster_terms"))
    )
    return support.join(assigned, "hashtag", "left").join(terms, "cluster", "left").select(
        "hashtag", "lines", "cluster", "cluster_terms"
    )


def hashtag_trend_bursts(
    posts: DataFrame, history_hours: int = 24, z: float = 3.0, min_count: int = 5
) -> DataFrame:
    """Hours in which a hashtag's count bursts far above its recent level.

    Counts are per (hashtag, UTC posting hour). The baseline of an hour is the
    mean and standard deviation over the ``history_hours`` hours before it,
    hours without the tag counting as zero. An hour bursts when its count is at
    least ``min_count`` and at least ``z`` standard deviations above the mean
    (with the deviation floored at 1 so a flat history is not infinitely
    sensitive). Returns ``(hashtag, hour, cnt, baseline, zscore)``.

    The window runs per hashtag over hourly counts, so its size is bounded by
    the number of hours, not by the number of posts.
    """
    hourly = (
        S.hashtags(posts, "text", keep=[(F.floor(F.unix_micros("posted_at") / F.lit(US_PER_HOUR))).alias("h")])
        .groupBy("hashtag", "h")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy("hashtag").orderBy("h").rangeBetween(-history_hours, -1)
    hist = hourly.select(
        "hashtag",
        "h",
        "cnt",
        F.coalesce(F.sum("cnt").over(w), F.lit(0)).cast("double").alias("s1"),
        F.coalesce(F.sum(F.col("cnt") * F.col("cnt")).over(w), F.lit(0)).cast("double").alias("s2"),
    )
    mean = F.col("s1") / F.lit(float(history_hours))
    var = F.greatest(F.col("s2") / F.lit(float(history_hours)) - mean * mean, F.lit(0.0))
    sd = F.greatest(F.sqrt(var), F.lit(1.0))
    scored = hist.select(
        "hashtag",
        F.timestamp_micros(F.col("h") * F.lit(US_PER_HOUR)).alias("hour"),
        "cnt",
        mean.alias("baseline"),
        ((F.col("cnt") - mean) / sd).alias("zscore"),
    )
    return scored.where((F.col("cnt") >= min_count) & (F.col("zscore") >= z))
