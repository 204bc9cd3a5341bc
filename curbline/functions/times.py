"""Expressions for timezone-naive (wall-clock) timestamps.

Trip timestamps have no time zone. Spark's ``to_timestamp``, ``date_format`` and ``date_trunc`` all
use the session time zone, which shifts values that fall into a daylight-saving gap. These
expressions stay in ``timestamp_ntz``, are independent of the session time zone, and return null
for unparseable input whether or not ANSI mode is on.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp format used by the CSV export.
EXPORT_TIMESTAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"

QUARTER_HOUR_SECONDS = 900
HOUR = 3600

# Keys are 12-hour timestamps without date, minute and second digits: "// 04:: PM" maps to "T16".
_ISO_HOUR_LOOKUP = ",".join(
    f"// {hour % 12 or 12:02d}:: {'AM' if hour < 12 else 'PM'}=T{hour:02d}"
    for hour in range(24)
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?\z"
)

TimestampLike = str | date | datetime


def timestamp_ntz_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal from a date, a naive datetime or an ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_export_time(text: Column) -> Column:
    """Read zero-padded 12-hour text such as ``03/10/2024 02:30:00 AM``.

    This runs on every row of the history, so it slices bytes into ISO order rather than match a
    pattern, which is slower. Looking up the frame checks the layout, and the cast checks the digits
    and the calendar.
    """
    substr = text.cast("binary").substr
    hour_key = F.concat(
        substr(3, 1), substr(6, 1), substr(11, 4), substr(17, 1), substr(20, 4)
    )
    hour_lookup = F.expr(f"str_to_map('{_ISO_HOUR_LOOKUP}', ',', '=')").cast(
        "map<string,binary>"
    )
    hour = F.try_element_at(hour_lookup, hour_key.cast("string"))
    year = F.nullif(substr(7, 4), F.lit(b"0000"))
    dash = F.lit(b"-")
    # The ".0" suffix stops the cast from reading malformed seconds as padding or a time zone.
    iso = F.concat(
        year, dash, substr(1, 2), dash, substr(4, 2), hour, substr(14, 6), F.lit(b".0")
    )
    return iso.cast("string").try_cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and no time zone."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time(text: Column, layout: str = EXPORT_TIMESTAMP_FORMAT) -> Column:
    """Parse ``text`` with the Spark datetime pattern ``layout``, falling back to ISO format."""
    if layout == EXPORT_TIMESTAMP_FORMAT:
        parsed = parse_export_time(text)
    else:
        utc_timestamp = F.try_to_timestamp(
            F.concat(text, F.lit(" Z")), F.lit(f"{layout} X")
        )
        parsed = F.timestamp_add("MICROSECOND", F.unix_micros(utc_timestamp), _epoch())
    return F.coalesce(parsed, parse_iso_time(text))


def format_time(timestamp: Column, layout: str = EXPORT_TIMESTAMP_FORMAT) -> Column:
    """Format a timestamp as ``layout`` using the only timezone-independent built-in formatter."""
    options = {"timestampNTZFormat": layout, "sep": "\x1f"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00."""
    return (timestamp - _epoch()).cast("long")


def epoch_microseconds(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    return ((timestamp - _epoch()).cast("decimal(20, 6)") * 1_000_000).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_seconds`` since midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    elapsed = (timestamp - midnight).cast("long")
    return F.timestamp_add("SECOND", elapsed - elapsed % step_seconds, midnight)


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return timestamp.cast("date").cast("string").substr(1, 7)


def _epoch() -> Column:
    return timestamp_ntz_literal("1970-01-01")
