"""Log timestamps such as ``9/Mar/2017:23:59:59``.

The time is kept as written (wall clock, no zone) in a TIMESTAMP_NTZ, so the
calendar day and hour never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/MMM/yyyy:HH:mm:ss with a one- or two-digit day and an English month.
LOG_TIME_TEXT = r"^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"

# English month abbreviations in calendar order, four characters apart.
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"


def parse_log_time(text: Column) -> Column:
    """Parse ``d/MMM/yyyy:HH:mm:ss`` into TIMESTAMP_NTZ; null unless a real time.

    One regular expression validates the shape, which puts every part at a
    fixed distance from the end; ``try_make_timestamp_ntz`` rejects impossible
    dates such as day 32.  Pass a column reference: the text is used several
    times.
    """
    def number(from_end: int, length: int) -> Column:
        return F.substring(text, -from_end, length).cast("int")

    # 1, 5, 9 and so on, or 0 for no month.
    place = F.instr(F.lit(MONTHS), F.lower(F.substring(text, -17, 3)))
    ts = F.try_make_timestamp_ntz(
        number(13, 4),
        F.shiftright(place + 3, 2),
        F.substring_index(text, "/", 1).cast("int"),
        number(8, 2),
        number(5, 2),
        number(2, 2).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(LOG_TIME_TEXT) & (place > 0), ts)
