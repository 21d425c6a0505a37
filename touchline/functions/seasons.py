"""Season labels from match dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schema import FIRST_SEASON_YEAR, LAST_SEASON_YEAR, SEASON_START_MONTH


def season_label(date: Column | str,
                 start_month: int = SEASON_START_MONTH,
                 first_year: int = FIRST_SEASON_YEAR,
                 last_year: int = LAST_SEASON_YEAR) -> Column:
    """Label a date with its season, such as ``2017-18``.

    A season starts on day 1 of ``start_month`` of year Y and ends the day before
    the same day of Y + 1; it is written as Y, a hyphen and the last two digits
    of Y + 1. Only seasons starting in ``first_year`` to ``last_year`` get a
    label; other dates (and null dates) get null. The boundary is the same for
    every competition, so calendar-year leagues fall into two labels.

    Shifting the date back by ``start_month - 1`` months moves every season
    start to 1 January, so the season year is the calendar year of the shifted
    date. The label is then picked from the short list of all labels, which is
    much faster than formatting it for every row.
    """
    d = F.col(date) if isinstance(date, str) else date
    y = F.year(F.add_months(d, -(start_month - 1)))
    labels = F.array(*[F.lit(f"{year}-{(year + 1) % 100:02d}") for year in range(first_year, last_year + 1)])
    return F.get(labels, y - first_year)
