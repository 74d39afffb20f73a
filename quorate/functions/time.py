"""Time helpers.  Every result is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with seconds, an optional 1-9 digit fraction and a Z or +-hh:mm offset.
ISO_INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$"



def iso_instant_ms(text: Column) -> Column:
    """Epoch milliseconds of an ISO instant, truncated to ms; null when the text is not one."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.unix_millis(text.try_cast("timestamp")))


def ms_to_utc_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less UTC wall time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", ms, epoch)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_iso_text(ms: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f]Z`` in UTC, the fraction present only when non-zero and without trailing zeros."""
    wall = F.date_format(ms_to_utc_ntz(ms), "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    return F.concat(wall, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z"))


def local_wall_time(ms: Column, zone: str) -> Column:
    """Wall time of an instant in ``zone`` (historical rules applied), as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ms_to_utc_ntz(ms))
