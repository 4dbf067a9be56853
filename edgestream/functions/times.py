"""Time conversions between text, epoch milliseconds and Spark timestamps (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with an optional decimal fraction of a second.
_CLOCK = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?$"


def clock_text_ms(text: Column) -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss[.fraction]`` read in UTC; fraction truncated to ms.

    The zone is written into the parsed text, so the result never depends on the
    session time zone.  Null when the text does not read (slash dates, bad days, ...).
    """
    whole = F.regexp_extract(text, _CLOCK, 1)
    fraction = F.regexp_extract(text, _CLOCK, 3)
    seconds = F.try_to_timestamp(F.concat(whole, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    millis = F.substring(F.rpad(fraction, 3, "0"), 1, 3).try_cast("long")
    return F.when(text.rlike(_CLOCK), F.unix_millis(seconds) + millis)


def event_ts(ts_ms: Column) -> Column:
    """TIMESTAMP (an instant) from epoch ms; exact to the millisecond, zone-independent."""
    return F.timestamp_millis(ts_ms)


def ntz_to_ms(ts: Column) -> Column:
    """Epoch ms of a TIMESTAMP_NTZ read as UTC wall time, truncated to ms."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)
    return F.floor(micros / 1000).cast("long")


def integer_text(text: Column) -> Column:
    """BIGINT of text that is exactly an integer (as JSON writes one), else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))
