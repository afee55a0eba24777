"""Report dates written as month-day-two-digit-year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day of one or two digits, a two-digit year, '-' between.
MDY_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z"
# Two-digit years from this one on are read as 19xx, below it as 20xx.
CENTURY_PIVOT = "69"


def parse_mdy(text: Column) -> Column:
    """Parse ``M-D-YY`` text into a date; anything else, or an impossible date, gives NULL.

    Years 69-99 mean 1969-1999 and 00-68 mean 2000-2068.  Padded and unpadded
    fields are both accepted ("04-03-23", "4-3-23"); ISO text, other separators
    and calendar-invalid dates ("02-30-23", "14-02-23") give NULL.
    """
    month_day, year = F.substring_index(text, "-", 2), F.right(text, F.lit(2))
    century = F.when(year >= CENTURY_PIVOT, "19").otherwise("20")
    return F.when(text.rlike(MDY_PATTERN), F.concat(century, year, F.lit("-"), month_day).try_cast("date"))
