"""Event-time parsing and zone-independent calendar helpers.

All calendar arithmetic here works on microseconds since the epoch, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 date or date-time: T or space separator, optional seconds and
# fraction, optional Z or +hh:mm / -hh:mm zone.
_ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
)


def strip_space(col: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 event-time text into a TIMESTAMP; anything else gives NULL.

    Text without a zone is read as UTC. The text is first checked against the
    accepted grammar, then rewritten into one canonical form with an explicit
    zone, so the cast neither accepts looser forms nor depends on the session
    time zone.
    """
    s = strip_space(text)
    date = F.regexp_extract(s, _ISO_PATTERN, 1)
    hm = F.regexp_extract(s, _ISO_PATTERN, 2)
    sec = F.regexp_extract(s, _ISO_PATTERN, 3)
    frac = F.regexp_extract(s, _ISO_PATTERN, 4)
    zone = F.regexp_extract(s, _ISO_PATTERN, 5)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        frac,
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(s.rlike(_ISO_PATTERN), canonical.try_cast("timestamp"))


def utc_day_number(ts: Column) -> Column:
    """Whole days since 1970-01-01 of an instant, counted in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
