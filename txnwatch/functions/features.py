"""Feature and presentation columns, all built from Spark SQL functions.

They are time-zone independent: hours and buckets come from epoch arithmetic,
so a session in any zone gives UTC results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Severity steps of the monitoring panels: (amber from, red from).
PERCENTAGE_STEPS = (30.0, 50.0)
COUNTRY_COUNT_STEPS = (40.0, 70.0)


def account_age_days(signup_time: Column, as_of: Column) -> Column:
    """Fractional days from signup to ``as_of``: whole 64-bit seconds over 86,400.

    Negative for a signup after ``as_of``; never overflows for very old signups.
    """
    # Epoch arithmetic, so daylight-saving changes in the session zone do not
    # add or remove an hour; the remainder keeps the dividend's sign, so the
    # seconds are truncated toward zero.
    micros = F.unix_micros(as_of) - F.unix_micros(signup_time)
    seconds = ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")
    return seconds.cast("double") / F.lit(float(SECONDS_PER_DAY))


def stored_account_age(age_days: Column) -> Column:
    """The integer the stored table keeps: days rounded half to even."""
    return F.bround(age_days, 0).cast("int")


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``width_seconds`` counted from the epoch (UTC)."""
    if width_seconds <= 0:
        raise ValueError("bucket width must be a positive number of seconds")
    width_us = F.lit(int(width_seconds) * 1_000_000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, width_us))


def safe_percentage(part: Column, total: Column) -> Column:
    """``part * 100 / total`` as a double, null when the total is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def severity_band(value: Column, steps: Sequence[float]) -> Column:
    """'green', 'amber' or 'red' for ``value`` against (amber, red) thresholds, inclusive."""
    amber, red = steps
    return (
        F.when(value >= F.lit(red), F.lit("red"))
        .when(value >= F.lit(amber), F.lit("amber"))
        .when(value.isNotNull(), F.lit("green"))
    )


def round_amount(amount: Column) -> Column:
    """Amounts to cents, half to even."""
    return F.bround(amount, 2)


def format_wire_time(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone is.

    Epoch seconds are added to a time without a zone, so no daylight-saving gap can move them.
    """
    seconds = F.unix_seconds(ts)
    since = F.make_dt_interval(days=F.floor(seconds / 86400).cast("int"), secs=F.pmod(seconds, F.lit(86400)))
    return F.substring((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string"), 1, 19)


def fraud_rule(count_24h: Column, threshold: int = 5) -> Column:
    """The fixed scorer: flagged when the 24-hour count reaches ``threshold``; null stays null."""
    return count_24h >= F.lit(threshold)
