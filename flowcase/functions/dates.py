"""Order-day parsing from the export's text dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an order date: four-digit year, one- or two-digit month and
# day, separated by '/', nothing else on the line.
ORDER_DATE_SHAPE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def parse_order_day(text: Column | str) -> Column:
    """``yyyy/M/d`` text to a date; null for anything else.

    The shape check rejects blanks, other separators and wider fields; the
    strict parser then rejects days that do not exist (``2025/11/31``) instead
    of rolling them over.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ORDER_DATE_SHAPE), F.try_to_date(c, "yyyy/M/d"))
