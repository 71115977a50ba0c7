"""Short preference vectors for users and movies, learned by alternating least squares.

The dot product of a user's and a movie's vector predicts the preference. The
vectors minimise the squared errors plus a penalty on their lengths that weighs
with every preference of the user and the movie, so prolific raters are held
back as much as rare ones.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.operators.util import numbered
from weblytics.session import checkpoint_root, scratch_path
from weblytics.sinks.tables import write_and_reload

KINDS = {"user": "user_id", "movie": "item_id"}


def learn_factors(prefs: DataFrame, rank: int = 10, penalty: float = 0.1, iterations: int = 20,
                  seed: int = 1) -> DataFrame:
    """Vectors of all users and movies in ``prefs`` (user_id, item_id, pref): kind, id, factors.

    ``prefs`` should hold one row per user and movie. The solver takes 32-bit
    ids only, so users and movies are numbered first. An empty table gives an
    empty result.
    """
    spark = prefs.sparkSession
    checkpoint_root(spark)  # the solver cuts its lineage there
    prefs = write_and_reload(spark, prefs.select("user_id", "item_id", F.col("pref").cast("float").alias("pref")),
                             scratch_path(spark, "preferences"))
    schema = "kind string, id bigint, factors array<float>"
    if prefs.isEmpty():
        return spark.createDataFrame([], schema)
    numbers = {kind: write_and_reload(spark, numbered(prefs.select(c).distinct(), c, kind), scratch_path(spark, kind))
               for kind, c in KINDS.items()}
    pairs = prefs
    for kind, c in KINDS.items():
        pairs = pairs.join(numbers[kind], c)
    model = ALS(rank=rank, regParam=penalty, maxIter=iterations, seed=seed, userCol="user", itemCol="movie",
                ratingCol="pref", coldStartStrategy="drop").fit(pairs.select("user", "movie", "pref"))
    vectors = {"user": model.userFactors, "movie": model.itemFactors}
    named = [numbers[kind].join(vectors[kind], F.col(kind) == vectors[kind]["id"])
             .select(F.lit(kind).alias("kind"), F.col(c).cast("bigint").alias("id"), F.col("features").alias("factors"))
             for kind, c in KINDS.items()]
    return named[0].unionByName(named[1])


def predict(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """``pairs`` (user_id, item_id, ...) with ``prediction``; null where the user or the movie has no vector."""
    for kind, c in KINDS.items():
        vectors = factors.filter(F.col("kind") == kind).select(F.col("id").alias(c), F.col("factors").alias(f"_{kind}"))
        pairs = pairs.join(vectors, c, "left")
    products = F.zip_with("_user", "_movie", lambda u, m: u.cast("double") * m.cast("double"))
    return pairs.withColumn("prediction", F.aggregate(products, F.lit(0.0), lambda a, b: a + b)).drop("_user", "_movie")
