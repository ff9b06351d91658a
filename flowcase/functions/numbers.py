"""Derived values and sums of money and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_value(quantity: Column | str = "quantity", rate: Column | str = "rate") -> Column:
    """quantity × rate as a double; null when either is null."""
    return _col(quantity).cast("double") * _col(rate)


def total_score(class_score: Column | str = "class_score",
                test_score: Column | str = "test_score") -> Column:
    """class score + test score; null when either is null."""
    return _col(class_score) + _col(test_score)


def double_sum(c: Column | str) -> Column:
    """Sum of non-null values as a double (null if none); very small, very large and non-finite values count as they are."""
    return F.sum(_col(c).cast("double"))


def double_mean(c: Column | str) -> Column:
    """Mean of non-null values as a double (null if none)."""
    return F.avg(_col(c).cast("double"))
