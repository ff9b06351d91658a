"""Colon-separated tag text to a list of tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_list(text: Column | str) -> Column:
    """Split tag text on ':' into a list of tags.

    Null or empty text gives one empty tag; trailing empty pieces are dropped,
    so text made only of colons gives no tag; inner empty pieces stay.  Tags are
    neither trimmed nor case-folded.
    """
    c = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return (F.when(c == "", F.array(F.lit("")))
            .when(c.rlike(r"^:+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(c, r":+\z", ""), ":", -1)))
