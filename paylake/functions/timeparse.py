"""Strict parsing of the ISO-8601 texts found on the wire.

Spark's lenient string casts accept forms the feeds must reject (``2026-3-1``,
zone names, a trailing ``.``) and reject forms they must accept (``10:00Z``).
The texts are therefore matched against one pattern and rebuilt into a single
canonical form that a strict formatter parses; the formatter then rejects dates
and times that do not exist on the calendar. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, then optionally 'T' or space, hh:mm, optional :ss and .fraction, optional Z or +hh:mm/-hh:mm
INSTANT_PATTERN = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
                   r"(Z|[+-]\d{2}:\d{2})?)?$")
# The usual form, with seconds and a zone. Year 0 and what follows a line's end are left to the strict formatter.
COMPLETE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
_CANONICAL_FORMAT = "yyyy-MM-dd['T'HH:mm[:ss[.SSSSSS]]]XXX"


def parse_instant(text: Column) -> Column:
    """Text to TIMESTAMP, null unless it is a real calendar date-time.

    A bare date is its midnight; a missing zone or ``Z`` means UTC; fractions
    beyond microseconds are truncated. After the pattern check the text is
    normalised ('T' separator, at most six fraction digits, explicit zone) and
    read by one strict formatter, which also rejects impossible dates and times.
    A text with seconds and a zone is cast as it is, which is much faster and
    rejects the same dates and times.
    """
    canonical = F.regexp_replace(F.translate(text, " ", "T"), r"(\.\d{6})\d+", "$1")
    canonical = F.when(canonical.rlike(r"(Z|[+-]\d{2}:\d{2})$"), canonical) \
        .otherwise(F.concat(canonical, F.lit("Z")))
    return F.when(text.rlike(COMPLETE_PATTERN), text.try_cast("timestamp")) \
        .when(text.rlike(INSTANT_PATTERN), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def parse_iso_date(text: Column) -> Column:
    """Text to DATE, null unless it is a real calendar date written YYYY-MM-DD."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at which a DATE begins in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))


def fixed_instant(text: str) -> Column:
    """A literal instant from ISO text, read as UTC when it has no zone."""
    return parse_instant(F.lit(text))


def utc_iso_text(instant: Column) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and '+00:00',
    whatever the session time zone (built from epoch microseconds)."""
    micros = F.unix_micros(instant)
    day_us = F.lit(86_400_000_000)
    time_of_day = F.pmod(micros, day_us)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("long").cast("string"), 2, "0")

    day = F.date_format(F.date_from_unix_date(F.floor(micros / day_us).cast("int")), "yyyy-MM-dd")
    return F.when(instant.isNotNull(), F.concat(
        day, F.lit("T"), two(F.floor(time_of_day / 3_600_000_000)), F.lit(":"),
        two(F.floor(F.pmod(time_of_day, F.lit(3_600_000_000)) / 60_000_000)), F.lit(":"),
        two(F.floor(F.pmod(time_of_day, F.lit(60_000_000)) / 1_000_000)), F.lit("."),
        F.lpad(F.pmod(time_of_day, F.lit(1_000_000)).cast("string"), 6, "0"), F.lit("+00:00")))
