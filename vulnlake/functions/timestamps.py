"""Feed time strings to timestamps without time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed times: minute precision, optional seconds, always UTC with a final Z.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?Z$"


def is_feed_time(col: Column) -> Column:
    """True when the string has the feed's time layout (the date may still be impossible)."""
    return F.coalesce(col.rlike(FEED_TIME_PATTERN), F.lit(False))


def parse_feed_time(col: Column) -> Column:
    """``2020-01-05T10:15Z`` -> 2020-01-05 10:15:00 (wall time, no zone shift).

    Anything that is not of the layout, or names an impossible date or time,
    gives null instead of failing the job.
    """
    parsed = F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm[:ss]'Z'")).cast("timestamp_ntz")
    return F.when(is_feed_time(col), parsed)
