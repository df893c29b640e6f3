"""Label and category expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(prefix: str, value: Column) -> Column:
    """``prefix`` + value lower-cased with every '-' and ' ' turned into '_'.

    Used for matrix columns (``view_``, ``buy_``) and mart columns (``shop_``,
    ``web_``).  NULL stays NULL.  Different values may map to one label and
    are then merged by whoever groups on it.
    """
    return F.concat(F.lit(prefix), F.lower(F.translate(value, "- ", "__")))


def age_bucket(age: Column) -> Column:
    """The mart's age category; minors fall in '18-24', NULL stays NULL."""
    return (F.when(age < 25, "18-24")
            .when(age < 35, "25-34")
            .when(age < 45, "35-44")
            .when(age < 55, "45-54")
            .when(age >= 55, ">=55"))
