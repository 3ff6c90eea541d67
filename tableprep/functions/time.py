"""Arithmetic on wall-clock times (TIMESTAMP_NTZ) that no session time zone touches.

Spark's date_trunc and timestampdiff first read such a time in the session's
zone, where an hour may be missing or come twice. Interval arithmetic doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(time: Column | str) -> Column:
    """The start of the hour that a wall-clock time falls in."""
    time = F.col(time) if isinstance(time, str) else time
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.extract(F.lit("SECOND"), time))


def elapsed(start: Column | str, end: Column | str, unit: str = "microseconds") -> Column:
    """Whole units from start to end, fractions cut off; negative if end comes first."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = ((end - start).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
    width = {"microseconds": 1, "milliseconds": 1_000, "seconds": 1_000_000, "days": 86_400_000_000}[unit]
    return micros if width == 1 else ((micros - micros % width) / width).cast("bigint")
