"""UTC date and time utilities. All expressions are independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.integers import integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

DEFAULT_MONTH = "2026-01"

# ISO 8601 with up to six fractional digits and an explicit time zone. The cast validates the calendar date.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:[0-5]\d)\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def start_of_day(day: date | str) -> datetime:
    """Return midnight UTC at the start of ``day``, given as a date or a ``YYYY-MM-DD`` string."""
    return datetime.combine(date.fromisoformat(str(day)), time(), UTC)


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the bucket of size ``width`` that contains ``ts``. Bucket 0 starts at the Unix epoch."""
    epoch_micros = F.unix_micros(ts)
    width_micros = F.lit(to_micros(width))
    return integer_divide(
        epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_floor(ts: Column | str, width: timedelta) -> Column:
    """Round ``ts`` down to the start of its bucket of size ``width``."""
    return F.timestamp_micros(time_bucket(ts, width) * to_micros(width))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), F.lit(24))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * to_micros(DAY))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def shift_timestamp(
    ts: Column | str, periods: Column | int, interval: timedelta
) -> Column:
    """Shift ``ts`` by ``periods`` fixed-length intervals. Negative values shift it backward."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(periods).cast("long") * to_micros(interval)
    )


def elapsed_time(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return ``end - start`` as a signed, fractional multiple of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Read ISO 8601 text such as ``2026-01-12T07:30:00Z``. Other text gives null, or an error if ``strict``."""
    parsed = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("not an ISO 8601 instant: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC. Six fractional digits are included unless they are all zero."""
    ts_ntz = F.timestamp_add(
        "SECOND", time_bucket(ts, SECOND), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    micros = F.pmod(F.unix_micros(ts), F.lit(to_micros(SECOND)))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(
        F.replace(ts_ntz.cast("string"), F.lit(" "), F.lit("T")), fraction, F.lit("Z")
    )


@dataclass(frozen=True)
class Month:
    """A reporting month in UTC, from ``start`` inclusive to ``end`` exclusive."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a month in ``YYYY-MM`` format."""
        try:
            start = datetime.strptime(text, "%Y-%m").replace(tzinfo=UTC)
        except ValueError:
            raise ValueError(f"a month is written as YYYY-MM, got {text!r}") from None
        return cls(start, (start + 31 * DAY).replace(day=1))

    def __str__(self) -> str:
        return f"{self.start:%Y-%m}"

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def contains(self, ts: Column, lead_in_days: int = 0) -> Column:
        """Check whether ``ts`` falls within the month or the preceding ``lead_in_days`` days."""
        return (ts >= F.lit(self.start - lead_in_days * DAY)) & (ts < F.lit(self.end))

    def locate(self, ts: Column) -> Column:
        """Classify ``ts`` as ``before``, ``inside`` or ``after`` the month. Nulls are preserved."""
        return (
            F.when(ts < F.lit(self.start), "before")
            .when(ts < F.lit(self.end), "inside")
            .when(ts >= F.lit(self.end), "after")
        )

    def clamp(self, ts: Column) -> Column:
        """Clamp timestamps outside the month to its first or last whole second. Nulls are preserved."""
        return (
            F.when(ts < F.lit(self.start), F.lit(self.start))
            .when(ts >= F.lit(self.end), F.lit(self.end - SECOND))
            .otherwise(ts)
        )
