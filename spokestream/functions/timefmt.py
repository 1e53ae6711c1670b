"""Time parsing and UTC rendering that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant as the feeds send it: date, 'T', time, optional fraction,
# then 'Z'; letters in any case.
# ``\z`` anchors at the very end (``$`` would also accept a trailing newline).
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[Zz]\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def iso_instant_seconds(text: Column) -> Column:
    """Epoch seconds of an ISO instant (fraction dropped); NULL when the text
    does not match the pattern or names no real instant (e.g. Feb 30, 24:00)."""
    whole = F.concat(F.upper(F.substring(text, 1, 19)), F.lit("+0000"))
    ts = F.try_to_timestamp(whole, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.unix_seconds(ts))


def epoch_to_ntz(epoch_seconds: Column) -> Column:
    """Epoch seconds to the UTC wall-clock time as TIMESTAMP_NTZ."""
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=epoch_seconds.cast("decimal(18,6)"))


def format_utc(epoch_seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss`` in UTC (24-hour clock)."""
    return F.regexp_replace(epoch_to_ntz(epoch_seconds).cast("string"), " ", "T")


def minute_partitions(epoch_seconds: Column) -> list[Column]:
    """Unpadded UTC year, month, day, hour and minute of an epoch time."""
    ntz = epoch_to_ntz(epoch_seconds)
    return [F.year(ntz).alias("year"), F.month(ntz).alias("month"),
            F.dayofmonth(ntz).alias("day"), F.hour(ntz).alias("hour"),
            F.minute(ntz).alias("minute")]


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch time."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def utc_date_ms(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms / 86400000).cast("int"))


def hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch time, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / 3600) * 3600)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def parse_utc_text(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text read as a UTC timestamp; NULL if invalid."""
    return F.try_to_timestamp(F.concat(F.upper(F.trim(text)), F.lit("+0000")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
