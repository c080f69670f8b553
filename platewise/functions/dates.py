"""Relative review dates (`3 months ago`, `Edited a year ago`) turned into
approximate calendar dates, counted back from the capture time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# `<amount> <unit>(s) ago`, optionally after `Edited`; the amount is a number or a/an/one.
RELATIVE_DATE = r"(?i)^(?:edited\s+)?(a|an|one|[0-9]+)\s+(minute|hour|day|week|month|year)s?\s+ago$"


def relative_amount(text: Column | str) -> Column:
    """The number in a relative date (`a`, `an`, `one` count as 1); null when the text has another form."""
    t = F.trim(col_of(text))
    word = F.lower(F.regexp_extract(t, RELATIVE_DATE, 1))
    return (F.when(word.isin("a", "an", "one"), F.lit(1))
            .when(word != "", word.try_cast("int")))


def relative_unit(text: Column | str) -> Column:
    """`minute`, `hour`, `day`, `week`, `month` or `year`; null when the text has another form."""
    unit = F.lower(F.regexp_extract(F.trim(col_of(text)), RELATIVE_DATE, 2))
    return F.when(unit != "", unit)


def approximate_date(text: Column | str, anchor: Column | str) -> Column:
    """Calendar date `amount units` before the anchor timestamp. Months and years
    step by calendar month (31 March minus one month is 29 February in a leap
    year); minutes and hours step back in time before taking the date."""
    n, unit, ts = relative_amount(text), relative_unit(text), col_of(anchor)
    day = F.to_date(ts)
    return (F.when(unit == "year", F.add_months(day, -12 * n))
            .when(unit == "month", F.add_months(day, -n))
            .when(unit == "week", F.date_sub(day, 7 * n))
            .when(unit == "day", F.date_sub(day, n))
            .when(unit == "hour", F.to_date(F.timestamp_add("HOUR", -n, ts)))
            .when(unit == "minute", F.to_date(F.timestamp_add("MINUTE", -n, ts))))
