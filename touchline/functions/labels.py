"""Text labels used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schema import MONTH_ABBREVIATIONS


def label_pair(first: Column | str, second: Column | str) -> Column:
    """``first`` and ``second`` joined by one space, a null part written ``NA``."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(second) if isinstance(second, str) else second
    return F.concat(F.coalesce(a, F.lit("NA")), F.lit(" "), F.coalesce(b, F.lit("NA")))


def month_abbreviation(month_num: Column) -> Column:
    """English three-letter month name for a month number 1 to 12.

    An array lookup keeps the name independent of the JVM locale.
    """
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.element_at(names, month_num)
