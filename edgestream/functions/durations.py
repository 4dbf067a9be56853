"""Durations written as ``<integer>.<unit>`` (for example ``30.seconds`` or ``6.HOURS``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units accepted in duration text (any case) and their length in nanoseconds.
UNIT_NANOS = {
    "nanoseconds": 1,
    "microseconds": 1_000,
    "milliseconds": 1_000_000,
    "seconds": 1_000_000_000,
    "minutes": 60_000_000_000,
    "hours": 3_600_000_000_000,
    "days": 86_400_000_000_000,
}

_PATTERN = r"^([+-]?[0-9]+)\.([A-Za-z]+)$"


def duration_ms(text: Column) -> Column:
    """Milliseconds of a duration text; sub-millisecond parts truncate; null when unreadable."""
    amount = F.regexp_extract(text, _PATTERN, 1).try_cast("long")
    unit = F.lower(F.regexp_extract(text, _PATTERN, 2))
    millis = F.lit(None).cast("long")
    for name, nanos in UNIT_NANOS.items():
        if nanos >= 1_000_000:
            value = F.try_multiply(amount, F.lit(nanos // 1_000_000).cast("long"))
        else:
            per_ms = F.lit(1_000_000 // nanos).cast("long")
            value = ((amount - F.pmod(amount, per_ms)) / per_ms).cast("long")
        millis = F.when(unit == name, value).otherwise(millis)
    return F.when(text.rlike(_PATTERN), millis)
