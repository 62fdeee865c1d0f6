"""Ratings as text and the sentiment label derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rating_text(rating: Column | str) -> Column:
    """The star rating as decimal text, the form the extract carries."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return c.cast("string")


def sentiment(overall: Column | str) -> Column:
    """'positive' from 3.5 up, 'negative' up to 2.5, else 'neutral'.

    The rating text is read as a number; NULL, non-numeric text and NaN give
    NULL rather than an error.
    """
    c = F.col(overall) if isinstance(overall, str) else overall
    r = c.try_cast("double")
    return (F.when(r.isNull() | F.isnan(r), F.lit(None).cast("string"))
            .when(r >= 3.5, F.lit("positive"))
            .when(r <= 2.5, F.lit("negative"))
            .otherwise(F.lit("neutral")))
