"""Event-time window arithmetic on epoch-millisecond columns.

Windows are half-open ``[start, end)``, aligned to the epoch, and a result is
labelled with the window's last millisecond, ``end - 1``.  Everything here is
a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windtally.policy import WindowPolicy

# UTC instants of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z in epoch ms:
# the range a TIMESTAMP column can hold.
MIN_TIMESTAMP_MS = -62135596800000
MAX_TIMESTAMP_MS = 253402300799999

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(time: str | Column, window_ms: int) -> Column:
    """Floor of ``time`` to the window grid, also for negative times; null where it does not fit 64 bits."""
    t = _col(time)
    return F.try_subtract(t, F.pmod(t, F.lit(window_ms).cast("bigint")))


def window_end(time: str | Column, window_ms: int) -> Column:
    return F.try_add(window_start(time, window_ms), F.lit(window_ms).cast("bigint"))


def arrival_class(arrival: str | Column, end: str | Column, lateness_ms: int) -> Column:
    """``on_time`` before the window end, ``late`` within the lateness, else ``dropped``.

    An entry whose window does not fit 64 bits has a null ``end`` and is dropped.
    """
    a, e = _col(arrival), _col(end)
    return (
        F.when(a < e, F.lit(ON_TIME))
        .when(a < F.coalesce(F.try_add(e, F.lit(lateness_ms).cast("bigint")), e), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )


def is_counted(arrival: str | Column, end: str | Column, lateness_ms: int) -> Column:
    """True when the entry reached the stream before the window's lateness limit."""
    limit = F.try_add(_col(end), F.lit(lateness_ms).cast("bigint"))
    return F.coalesce(_col(arrival) < F.coalesce(limit, _col(end)), F.lit(False))


def millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP; null outside the years 1 to 9999."""
    m = _col(ms)
    return F.when(
        m.between(F.lit(MIN_TIMESTAMP_MS), F.lit(MAX_TIMESTAMP_MS)), F.timestamp_millis(m)
    )


def timestamp_to_millis(ts: str | Column) -> Column:
    """TIMESTAMP (or TIMESTAMP_NTZ read as UTC) to epoch milliseconds, truncating microseconds."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def iso_label(ms: str | Column) -> Column:
    """ISO-8601 UTC text of an epoch-ms instant, as ``java.time`` prints it.

    Three fraction digits when the milliseconds are not zero, no fraction for a
    whole second, and no seconds either for a whole minute.  Needs the session
    time zone to be UTC (see :func:`windtally.session.use_utc`).  Instants
    outside the years 1 to 9999 get a null label instead of failing the job.
    """
    m = _col(ms)
    ts = millis_to_timestamp(m)
    return (
        F.when(F.pmod(m, F.lit(1000)) != 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
        .when(F.pmod(m, F.lit(60000)) != 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm'Z'"))
    )


def wrap_int32(total: str | Column) -> Column:
    """A 64-bit sum wrapped the way a 32-bit accumulator overflows."""
    t = _col(total)
    two31 = F.lit(2147483648).cast("bigint")
    two32 = F.lit(4294967296).cast("bigint")
    return (F.pmod(t + two31, two32) - two31).cast("int")


def with_window(df, policy: WindowPolicy, time: str = "time"):
    """Add ``window_end`` and ``label`` columns for ``policy``'s window length."""
    end = window_end(time, policy.window_ms)
    return df.withColumn("window_end", end).withColumn(
        "label", F.col("window_end") - F.lit(1).cast("bigint")
    )
