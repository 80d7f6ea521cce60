"""Time handling: epoch conversion, local time, API time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Dashboard zone, its label, and its fixed offset used for the hour of day.
LOCAL_ZONE = "Asia/Kolkata"
LOCAL_ZONE_LABEL = "IST"
LOCAL_OFFSET_MINUTES = 330

#: Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

#: The only history time text the producer accepts: UTC, 1 to 6 fraction digits, 'Z'.
API_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"
API_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"

#: Text form of a session start.
SESSION_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_played_at(epoch_seconds) -> Column:
    """Whole-second UTC time of epoch seconds, the fraction dropped.

    NULL for NULL, NaN or infinite input, and for values outside years 1 to
    9999 (a time sent in milliseconds, for instance).
    """
    e = _as_col(epoch_seconds).cast("double")
    whole = F.when(~F.isnan(e), e.try_cast("long"))
    in_range = (whole >= F.lit(MIN_EPOCH_SECONDS)) & (whole <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(whole))


def epoch_seconds(ts) -> Column:
    """A timestamp as epoch seconds (double, fraction kept)."""
    return (F.unix_micros(_as_col(ts)) / F.lit(1_000_000.0)).cast("double")


def local_hour(ts, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Hour of day (0-23) of the time shifted by a fixed offset; NULL stays NULL.

    Computed from epoch microseconds, so the session time zone does not matter.
    """
    day = 86_400_000_000
    shifted = F.unix_micros(_as_col(ts)) + F.lit(offset_minutes * 60_000_000)
    return F.floor(F.pmod(shifted, F.lit(day)) / F.lit(3_600_000_000)).cast("int")


def to_local_time(ts, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` as a zoneless timestamp (UTC session assumed)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _as_col(ts).cast("timestamp_ntz"))


def format_local_time(ts, zone: str = LOCAL_ZONE, label: str = LOCAL_ZONE_LABEL) -> Column:
    """Text such as ``02 Jan 00:00 IST``."""
    return F.concat(F.date_format(to_local_time(ts, zone), "dd MMM HH:mm"), F.lit(" " + label))


def parse_api_time(text) -> Column:
    """Parse history time text strictly; anything but the exact UTC form gives NULL."""
    t = _as_col(text)
    return F.when(t.rlike(API_TIME_PATTERN), F.try_to_timestamp(t, F.lit(API_TIME_FORMAT)))


def session_text(ts) -> Column:
    """A session start as text ``yyyy-MM-dd HH:mm:ss`` (UTC session assumed)."""
    return F.date_format(_as_col(ts), SESSION_TEXT_FORMAT)
