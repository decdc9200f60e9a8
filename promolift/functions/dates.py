"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Period:
    """The half-open range [start, end) between two UTC midnights. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def holds(self, column: str = "order_created_at") -> Column:
        """Check whether a timestamp column is within the period. Nulls match only a fully unbounded period."""
        return F.expr(self.condition(column))

    def condition(self, column: str = "order_created_at") -> str:
        """Return the ``holds`` predicate as a SQL string."""
        bounds = ((">=", self.start), ("<", self.end))
        predicates = [
            f"{column} {op} TIMESTAMP '{day} 00:00:00Z'" for op, day in bounds if day
        ]
        return " AND ".join(predicates) or "true"

    @staticmethod
    def spanning(periods: Collection[Period]) -> Period:
        """Return the shortest period that contains all of ``periods``."""
        starts = [period.start for period in periods]
        ends = [period.end for period in periods]
        return Period(
            min(starts) if all(starts) else None, max(ends) if all(ends) else None
        )


def get_month_period(day: date, offset: int = 0) -> Period:
    """Return the calendar month ``offset`` months after the one containing ``day``."""
    month_index = day.year * 12 + day.month - 1 + offset
    return Period(
        *(
            date(month // 12, month % 12 + 1, 1)
            for month in (month_index, month_index + 1)
        )
    )


def get_full_months(start: date, end: date) -> list[Period]:
    """Return the calendar months fully contained in [start, end), in chronological order."""
    num_months = (end.year - start.year) * 12 + end.month - start.month
    return [
        month
        for offset in range(num_months)
        if (month := get_month_period(start, offset)).start >= start
    ]


def utc_date(column: str = "order_created_at") -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def utc_hour(column: str) -> Column:
    """Return the UTC hour (0-23) of a timestamp column."""
    return F.expr(f"int(pmod(unix_seconds({column}), 86400) div 3600)")


def days_after(day: date, column: str = "order_created_at") -> Column:
    """Return the number of days from ``day`` to the UTC date of a timestamp column."""
    return F.datediff(utc_date(column), F.lit(day))


def days_before(day: date, column: str = "order_created_at") -> Column:
    """Return the number of days from the UTC date of a timestamp column to ``day``."""
    return F.datediff(F.lit(day), utc_date(column))


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(hours).cast("long") * MICROS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_local_time(spark: SparkSession, timestamp_col: str, zone_col: str) -> Column:
    """Shift a timestamp so that its UTC fields show local time. Return null unless the zone is an IANA name.

    Spark fails the job on an unknown zone and also accepts offsets such as "+03:00", so ``zone_col``
    is first validated against the JVM's zone IDs. That list includes the non-IANA SystemV aliases
    and omits three names that Spark resolves itself.
    """
    jvm_zones = spark._jvm.java.lang.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    valid_zones = {name for name in jvm_zones if not name.startswith("SystemV/")} | {
        "EST",
        "MST",
        "HST",
    }
    return F.expr(
        f"CASE WHEN {zone_col} IN {tuple(sorted(valid_zones))} THEN from_utc_timestamp({timestamp_col}, {zone_col}) END"
    )
