"""Date text parsing shared by every query that needs a calendar day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-m-d (year 0001 to 9999, 1-2 digit month and day), optionally followed by
# 'T' or a space and anything else; surrounding white space is ignored.
DATE_TEXT_PATTERN = r"^\s*((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[T ][\s\S]*)?\s*$"


def parse_date(text: Column) -> Column:
    """Calendar date of a bulletin date text, or null when the text is not a date.

    The time part is ignored without any time-zone shift, and impossible dates
    such as 2021-02-30 or month 13 give null instead of raising under ANSI mode.
    The text is matched once and parsed once per row.
    """
    return F.try_to_date(F.regexp_extract(text, DATE_TEXT_PATTERN, 1), "yyyy-M-d")
