"""Instants, local wall-clock times and day bounds as Column expressions.

All instants are UTC ``timestamp`` values under a UTC session zone.  Local
times are derived per row from a zone column, so one plan serves users in
every zone, and calendar-day arithmetic happens on dates before converting
back, which keeps 23- and 25-hour days right across clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time accepted in event payloads: date, 'T', time with optional
# seconds and fraction, then 'Z', an offset, or nothing (read as UTC).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text) -> Column:
    """ISO-8601 text to a UTC instant; an offset is honoured, none means UTC.

    Text that is not a real date-time ('', 'TBD', month 13) gives null.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def parse_iso_date(text) -> Column:
    """'yyyy-MM-dd' text to a date; anything else gives null."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def local_midnight(day, zone) -> Column:
    """The UTC instant at which the local calendar day ``day`` starts in ``zone``."""
    return F.to_utc_timestamp(_col(day).cast("timestamp"), _col(zone))


def local_wall(ts, zone) -> Column:
    """Wall-clock time of an instant in ``zone``, as ``timestamp_ntz``."""
    return F.from_utc_timestamp(_col(ts), _col(zone)).cast("timestamp_ntz")


def local_date(ts, zone) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(_col(ts), _col(zone)))


def clock_12h(ts, zone) -> Column:
    """12-hour clock label such as '09:05 AM' in ``zone``; null stays null."""
    return F.date_format(F.from_utc_timestamp(_col(ts), _col(zone)), "hh:mm a")


def clock_24h(ts, zone) -> Column:
    """24-hour clock label such as '17:30' in ``zone``."""
    return F.date_format(F.from_utc_timestamp(_col(ts), _col(zone)), "HH:mm")


def when_instant(when, zone) -> Column:
    """Instant of a calendar ``when`` struct (date, dateTime, timeZone).

    A non-null ``date`` wins and means local midnight of that date in
    ``zone`` (the calendar's zone); otherwise ``dateTime`` is read as ISO-8601.
    """
    when = _col(when)
    return F.when(
        when["date"].isNotNull(), local_midnight(parse_iso_date(when["date"]), zone)
    ).otherwise(parse_iso_instant(when["dateTime"]))


def when_instant_fixed(when, hours: int = 8) -> Column:
    """Like :func:`when_instant`, but an all-day date sits at a fixed UTC hour.

    The journal places all-day dates at 08:00 UTC all year, whatever the zone.
    """
    when = _col(when)
    day = parse_iso_date(when["date"])
    fixed = F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + hours * 3600)
    return F.when(when["date"].isNotNull(), fixed).otherwise(parse_iso_instant(when["dateTime"]))


def epoch_to_instant(seconds) -> Column:
    """Epoch seconds to a UTC instant."""
    return F.timestamp_seconds(_col(seconds).cast("long"))


def iso_utc_text(ts) -> Column:
    """UTC text 'yyyy-MM-ddTHH:mm:ssZ' with whole seconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
