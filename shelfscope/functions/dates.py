"""Date expressions for sales periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.config import SPREADSHEET_EPOCH

# Largest spreadsheet day number that is still a valid date (9999-12-31).
_MAX_DAY_NUMBER = 2958465

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DAY_NUMBER = r"^\d{1,7}$"


def parse_period(text: Column) -> Column:
    """Parse the sheet's month text to a date, or null when it is not one.

    Accepted spellings, after trimming surrounding white space:
    ``2024-05-01``, ``2024-05-01 00:00:00`` (the time is dropped) and a
    spreadsheet day number such as ``45413`` (days after 1899-12-30).
    Anything else, impossible dates such as ``2024-13-01`` included, is null.
    """
    # Surrounding white space (the characters of the regular-expression class
    # \s) is trimmed; the shape checks below make the casts strict.
    t = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    epoch_day = F.unix_date(F.lit(SPREADSHEET_EPOCH).cast("date"))
    day_number = F.when(t.rlike(_DAY_NUMBER), t.try_cast("int"))
    return (
        F.when(t.rlike(_DATE_TEXT), t.try_cast("date"))
        .when(t.rlike(_DATETIME_TEXT), t.try_cast("timestamp_ntz").cast("date"))
        .when(day_number <= _MAX_DAY_NUMBER,
              F.date_from_unix_date(epoch_day + day_number))
    )


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def month_index(date: Column) -> Column:
    """Months since year 0: ``year * 12 + month - 1``.

    Differences of this index count calendar months, whatever the day.
    """
    return F.year(date) * 12 + F.month(date) - 1
