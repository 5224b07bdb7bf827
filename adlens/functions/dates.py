"""Times of log rows, free of any time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOGGED = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def logged_time(col: str = "requestdate") -> Column:
    """'YYYY-MM-DD HH:MM:SS', or the same with '/', as a timestamp without zone;
    any other text is NULL."""
    c = F.col(col)
    return F.when(c.rlike(_LOGGED), F.translate(c, "/", "-").try_cast("timestamp_ntz"))


def seconds(time: Column) -> Column:
    """Seconds from 1970 to a timestamp without zone."""
    return (F.unix_date(time.cast("date")).cast("bigint") * 86400
            + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))
