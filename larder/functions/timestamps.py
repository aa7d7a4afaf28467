"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
# Epoch microseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999999;
# values outside cannot be represented and become NULL instead of failing.
_MIN_MICROS = -62_135_596_800_000_000
_MAX_MICROS = 253_402_300_799_999_999


def micros_to_timestamp(micros: Column | str, whole_seconds: bool = True) -> Column:
    """Epoch microseconds to TIMESTAMP_NTZ, rounded down to the second by default.

    The value is added to the NTZ epoch, so no zone enters the computation.
    """
    m = F.col(micros) if isinstance(micros, str) else micros
    if whole_seconds:
        m = F.try_subtract(m, F.pmod(m, F.lit(_MICROS_PER_SECOND)))
    in_range = m.between(F.lit(_MIN_MICROS), F.lit(_MAX_MICROS))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(in_range, F.timestamp_add("MICROSECOND", m, epoch))


def millis_to_instant(millis: Column | str) -> Column:
    """Epoch milliseconds to TIMESTAMP; values outside the years 1 to 9999 become NULL."""
    m = F.col(millis) if isinstance(millis, str) else millis
    return F.when(m.between(F.lit(_MIN_MICROS // 1000), F.lit(_MAX_MICROS // 1000)), F.timestamp_millis(m))


def timestamp_to_micros(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ to epoch microseconds, from its date and clock fields, without a zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = (days * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * _MICROS_PER_SECOND + (F.extract(F.lit("SECOND"), t) * _MICROS_PER_SECOND).cast("bigint")


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text 'YYYY-MM-DDTHH:MM:SS' of a TIMESTAMP_NTZ, fraction dropped."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.replace(F.substring(t.cast("string"), 1, 19), F.lit(" "), F.lit("T"))
