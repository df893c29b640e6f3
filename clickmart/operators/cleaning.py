"""Row cleaning for raw logs and the data-quality report of what it drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "-"


def known(column: str | Column, placeholder: str = PLACEHOLDER) -> Column:
    """Not NULL and not exactly the placeholder."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & (c != F.lit(placeholder))


def clean_url_logs(logs: DataFrame) -> DataFrame:
    """Keep log lines whose uid and url are both known.  Values are kept as
    they are; repeated lines stay repeated.  Applying it twice changes
    nothing."""
    return logs.where(known("uid") & known("url"))


def rejection_reason(placeholder: str = PLACEHOLDER) -> Column:
    """The first reason that makes cleaning drop a line, else NULL."""
    uid, url = F.col("uid"), F.col("url")
    return (F.when(uid.isNull(), "null_uid")
            .when(uid == placeholder, "placeholder_uid")
            .when(url.isNull(), "null_url")
            .when(url == placeholder, "placeholder_url"))


def rejected_url_logs(logs: DataFrame) -> DataFrame:
    """Count the lines cleaning drops, per reason (reasons without lines are
    absent).  Together with the clean count they add up to the table."""
    return (logs.select(rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
