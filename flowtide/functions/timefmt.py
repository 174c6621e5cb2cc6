"""Time parsing and formatting as Column expressions.

None of these depend on the session time zone: texts are read as UTC by
appending an explicit ``Z`` offset, and timestamps are written back as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collector time text: date, space, time, optional fraction of 1 to 9 digits.
FLOW_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,9})?\z"


def _utc_seconds(text19: Column, pattern: str) -> Column:
    return F.try_to_timestamp(F.concat(text19, F.lit("Z")), F.lit(pattern + "X"))


def parse_flow_time(text: Column) -> Column:
    """Collector time text to a timestamp, UTC, truncated to whole ms.

    Null when the text is not ``yyyy-MM-dd HH:mm:ss[.f{1,9}]`` or does not
    name a real date and time (a ``T`` separator, Feb 30 and 24:00 all fail).
    """
    base = _utc_seconds(F.substring(text, 1, 19), "yyyy-MM-dd HH:mm:ss")
    millis = F.when(
        F.length(text) > 20, F.rpad(F.substring(text, 21, 3), 3, "0").try_cast("long")
    ).otherwise(F.lit(0).cast("long"))
    return F.when(
        text.rlike(FLOW_TIME_PATTERN) & base.isNotNull(),
        F.timestamp_micros(F.unix_micros(base) + millis * 1000),
    )


def parse_asn1_time(text: Column) -> Column:
    """Certificate validity text to a UTC timestamp.

    ``YYMMDDHHMMSSZ`` (years 50-99 are 19YY, 00-49 are 20YY) or
    ``YYYYMMDDHHMMSSZ``; null for anything else.
    """
    yy = F.substring(text, 1, 2).try_cast("int")
    century = F.when(yy >= 50, F.lit("19")).otherwise(F.lit("20"))
    short = F.concat(century, F.substring(text, 1, 12))
    long_ = F.substring(text, 1, 14)
    digits = (
        F.when(text.rlike(r"^\d{12}Z\z"), short)
        .when(text.rlike(r"^\d{14}Z\z"), long_)
    )
    return _utc_seconds(digits, "yyyyMMddHHmmss")


def format_utc(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Timestamp to UTC text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the UTC interval of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
