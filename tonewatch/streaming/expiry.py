"""State expiry for streaming jobs, so that state size scales with traffic rather than job age.

Expiry is defined as a rule on the rows, so results do not depend on batch boundaries.
The watermark only tells Spark when it can evict state that has already expired under that rule.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from tonewatch.functions.times import HOUR, to_micros, micros_between


@dataclass(frozen=True)
class Expiry:
    """A state TTL (``after``) for input that is out of order by at most ``lateness``.

    Both use arrival or poll time, never a message's self-reported timestamp. Do not change either
    duration for an existing checkpoint.
    """

    after: timedelta
    lateness: timedelta = HOUR

    def __post_init__(self):
        if min(self.after, self.lateness) < timedelta(0):
            raise ValueError("An expiry has no negative spans")


def with_inclusive_watermark(df: DataFrame, column: str, delay: timedelta) -> DataFrame:
    """Add a watermark that, unlike Spark's default, accepts rows exactly ``delay`` late."""
    return df.withWatermark(column, f"{delay // timedelta(seconds=1) + 1} seconds")


def with_expiring_day(df: DataFrame, clock: str, expiry: Expiry) -> DataFrame:
    """Add a UTC ``day`` window on the ``clock`` column. Rows with a null time are dropped.

    Aggregations grouped by this window evict a day's state once the expiry has passed since its end.
    """
    watermarked = with_inclusive_watermark(df, clock, expiry.after + expiry.lateness)
    return watermarked.withColumn("day", window(clock, "24 hours"))


def filter_unexpired_rows(
    df: DataFrame, event_time_col: str, expiry: Expiry, clock: str = "fetched_at"
) -> DataFrame:
    """Keep rows whose event time is within the expiry of ``clock``, and watermark on event time.

    The bound applies in both directions, so a row dated years ahead cannot advance the watermark,
    and no retained row falls behind it.
    """
    unexpired = df.filter(
        F.abs(micros_between(event_time_col, clock)) <= to_micros(expiry.after)
    )
    return with_inclusive_watermark(
        unexpired, event_time_col, 2 * expiry.after + expiry.lateness
    )
