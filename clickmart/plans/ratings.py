"""Rating histograms.

For one item and for all items, count the ratings 1..5 as two zero-filled
five-slot arrays; a per-item form gives every item its histogram at once.
Ratings rows with a missing item or rating, or a rating outside 1..5, are
ignored, or make a strict run fail (``validate_ratings`` lists them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.histograms import dense_histogram
from clickmart.sources import files
from clickmart.sources.tables import read_table

RATING_VALUES = [1, 2, 3, 4, 5]
DEFAULT_ITEM = 9


class InvalidRatings(ValueError):
    """Raised by a strict run when some ratings rows are unusable."""


def rejection_reason() -> F.Column:
    """The first reason a ratings row is unusable, else NULL."""
    item, rating = F.col("item_id"), F.col("rating")
    return (F.when(item.isNull(), "null_item")
            .when(rating.isNull(), "null_rating")
            .when(~rating.between(1, 5), "rating_out_of_range"))


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every unusable row with all its columns and the reason."""
    return (ratings.select("user_id", "item_id", "rating", "ts", rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def rating_histogram(ratings: DataFrame, item_id: int = DEFAULT_ITEM, strict: bool = False) -> DataFrame:
    """One row: ``hist_film`` for ``item_id`` and ``hist_all`` over all rows
    (NULL items included), each five counts for ratings 1..5."""
    if strict and not validate_ratings(ratings).isEmpty():
        raise InvalidRatings("ratings hold rows with a missing item or rating, or a rating outside 1..5")
    rating = F.col("rating")
    return ratings.agg(
        dense_histogram(rating, RATING_VALUES, F.col("item_id") == F.lit(item_id)).alias("hist_film"),
        dense_histogram(rating, RATING_VALUES).alias("hist_all"))


def rating_histograms_by_item(ratings: DataFrame) -> DataFrame:
    """Per item with usable ratings: its five-slot histogram and their sum."""
    usable = ratings.where(F.col("item_id").isNotNull() & F.col("rating").between(1, 5))
    return (usable.groupBy("item_id")
            .agg(dense_histogram(F.col("rating"), RATING_VALUES).alias("hist"),
                 F.count(F.lit(1)).alias("ratings")))


def rating_histogram_job(spark: SparkSession, ratings_path: str, output_path: str,
                         item_id: int = DEFAULT_ITEM, strict: bool = False) -> DataFrame:
    """Read headerless TSV ratings with the declared schema and write one
    JSON document holding both arrays."""
    ratings = files.read_ratings(spark, ratings_path, strict=strict)
    result = rating_histogram(ratings, item_id, strict=strict)
    files.write_json_document(result, output_path)
    return result


def _ratings(spark, root):
    return read_table(spark, root, "ratings", ["user_id", "item_id", "rating", "ts"])


def rating_histogram_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rating_histogram(_ratings(spark, root))


def rating_histograms_by_item_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rating_histograms_by_item(_ratings(spark, root))


def validate_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return validate_ratings(_ratings(spark, root))


# DuckDB statement of the histograms over a ``ratings`` view.
RATING_HISTOGRAM_SQL = """
SELECT [count_if(item_id = 9 AND rating = 1), count_if(item_id = 9 AND rating = 2),
        count_if(item_id = 9 AND rating = 3), count_if(item_id = 9 AND rating = 4),
        count_if(item_id = 9 AND rating = 5)] AS hist_film,
       [count_if(rating = 1), count_if(rating = 2), count_if(rating = 3),
        count_if(rating = 4), count_if(rating = 5)] AS hist_all
FROM ratings
"""

RATING_HISTOGRAMS_BY_ITEM_SQL = """
SELECT item_id,
       [count_if(rating = 1), count_if(rating = 2), count_if(rating = 3),
        count_if(rating = 4), count_if(rating = 5)] AS hist,
       count(*) AS ratings
FROM ratings
WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY item_id
"""

VALIDATE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts,
       CASE WHEN item_id IS NULL THEN 'null_item'
            WHEN rating IS NULL THEN 'null_rating'
            ELSE 'rating_out_of_range' END AS reason
FROM ratings
WHERE item_id IS NULL OR rating IS NULL OR rating NOT BETWEEN 1 AND 5
"""
