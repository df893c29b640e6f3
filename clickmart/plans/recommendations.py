"""Expected ratings, and items to recommend.

The model is the mean rating plus an effect per item and per user.  An effect
is the mean deviation, drawn towards 0 by ``noise / variance``: the less the
true effects differ, the less a few ratings count.  Both variances are estimated
from the training rows, so nothing has to be tuned.

A user's effect raises all items alike, so all users share one order of items
and each gets the first ones they have not rated.  No user by item table is
built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.operators.partitioning import checked_broadcast
from clickmart.session import checkpointed, run_folder
from clickmart.sources.tables import read_table

RECOMMENDED = 10
# 2024-03-22 00:00:00 UTC: earlier ratings train, later ones are predicted.
TRAIN_BEFORE = 1711065600


@dataclass(frozen=True)
class RatingModel:
    """``items`` and ``users`` hold (id, effect); an unknown id has effect 0."""
    mean: float
    items: DataFrame
    users: DataFrame

    def save(self, folder: str) -> None:
        spark = self.items.sparkSession
        self.items.write.parquet(f"{folder}/items")
        self.users.write.parquet(f"{folder}/users")
        spark.createDataFrame([(self.mean,)], "mean DOUBLE").write.parquet(f"{folder}/mean")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> RatingModel:
        return RatingModel(spark.read.parquet(f"{folder}/mean").first()[0],
                           spark.read.parquet(f"{folder}/items"), spark.read.parquet(f"{folder}/users"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """(user_id, item_id, prediction) for each pair, between 1 and 5."""
        effects = F.coalesce(F.col("item_effect"), F.lit(0.0)) + F.coalesce(F.col("user_effect"), F.lit(0.0))
        known = _join_small(pairs, self.items, "item_id").join(self.users, "user_id", "left")
        return known.select("user_id", "item_id", F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.lit(self.mean) + effects))
                            .alias("prediction"))


def _join_small(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    small = checked_broadcast(lookup)
    return rows.join(small if small is not None else lookup, key, "left")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("item_id").isNotNull() & F.col("rating").between(1, 5))


def _effects(deviations: DataFrame, key: str, name: str) -> DataFrame:
    """The shrunk mean deviation of each key.

    Two different ratings of one key share only its effect, so the mean product
    of such pairs estimates how much the true effects vary."""
    d = F.col("deviation")
    sums = checkpointed(deviations.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(d).alias("s"),
                                                    F.sum(d * d).alias("q")))
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    total = sums.agg(F.sum(n).alias("n"), F.sum(q).alias("q"), F.sum(s * s - q).alias("products"),
                     F.sum(n * n - n).alias("pairs")).first()
    variance = total["products"] / total["pairs"] if total["pairs"] else 0.0
    if variance <= 0:
        return sums.select(key, F.lit(0.0).alias(name))
    noise = max(total["q"] / total["n"] - variance, 0.0)
    return sums.select(key, (s / (n + F.lit(noise / variance))).alias(name))


def train_rating_model(ratings: DataFrame) -> RatingModel:
    """Learn from valid ratings; repeated rows count each time.  Without any
    rows every prediction is 3, the middle of the scale."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    mean = 3.0 if mean is None else mean
    deviations = ratings.select("user_id", "item_id", (F.col("rating") - F.lit(mean)).alias("deviation"))
    items = checkpointed(_effects(deviations, "item_id", "item_effect"))
    left = _join_small(deviations, items, "item_id").select("user_id", (F.col("deviation") - F.col("item_effect")).alias("deviation"))
    return RatingModel(mean, items, checkpointed(_effects(left, "user_id", "user_effect")))


def recommend(model: RatingModel, rated: DataFrame, top: int = RECOMMENDED) -> DataFrame:
    """(user_id, rank, item_id, prediction): each user's ``top`` best items
    among those they have not rated, fewer if fewer exist.  ``rated`` holds each
    user's items.

    A user with r ratings finds their items among the first r + ``top`` of the
    common order, in the gaps between the places of the rated ones."""
    rated = checkpointed(rated.select("user_id", "item_id").distinct())
    most = rated.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    order = [F.col("item_effect").desc(), F.col("item_id")]
    best = model.items.orderBy(*order).limit(most + top)
    best = checkpointed(best.select("item_id", F.row_number().over(Window.orderBy(*order)).alias("place")))
    end = rated.select("user_id").distinct().withColumn("place", F.lit(best.count() + 1))
    small = checked_broadcast(best)
    taken = rated.join(small if small is not None else best, "item_id").select("user_id", "place").unionByName(end)
    per_user = Window.partitionBy("user_id").orderBy("place")
    gaps = taken.select("user_id", (F.lag("place", 1, 0).over(per_user) + 1).alias("first"), (F.col("place") - 1).alias("last"),
                        F.row_number().over(per_user).alias("gap"))
    free_before = F.col("first") - F.col("gap")
    places = (gaps.withColumn("_free", free_before).where((F.col("first") <= F.col("last")) & (F.col("_free") < top))
              .select("user_id", "_free", F.posexplode(F.sequence("first", F.least("last", F.col("first") + top - 1 - F.col("_free")))))
              .select("user_id", (F.col("_free") + F.col("pos") + 1).alias("rank"), F.col("col").alias("place")))
    chosen = places.join(small if small is not None else best, "place").select("user_id", "rank", "item_id")
    return chosen.join(model.predict(chosen.select("user_id", "item_id")), ["user_id", "item_id"]).select(
        "user_id", "rank", "item_id", "prediction")


def rating_predictions(ratings: DataFrame, folder: str, train_before: int = TRAIN_BEFORE) -> DataFrame:
    """Train on ratings before ``train_before`` (epoch seconds), save the model
    under ``folder/model`` and each training user's recommendations under
    ``folder/recommendations``, and predict every (user, item) rated later."""
    valid = valid_ratings(ratings)
    training = valid.where(F.col("ts") < train_before)
    train_rating_model(training).save(f"{folder}/model")
    model = RatingModel.load(ratings.sparkSession, f"{folder}/model")
    recommend(model, training).write.parquet(f"{folder}/recommendations")
    return model.predict(valid.where(F.col("ts") >= train_before).select("user_id", "item_id").distinct())


def rating_predictions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    ratings = read_table(spark, root, "ratings", ["user_id", "item_id", "rating", "ts"])
    return rating_predictions(ratings, run_folder(spark, "rating-model"))
