"""Normalisation, money, flag and time helpers shared by many operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tombstone texts that mean "live" (compared after trim and lower-casing);
# any other non-null value marks a row as deleted.
LIVE_FLAG_TEXTS = ["", "false", "f", "no", "n", "0"]



def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def end_of_time() -> Column:
    """valid_to of open type-2 versions."""
    return F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_key(c: str | Column) -> Column:
    """Business-key normalisation: trimmed upper-case text."""
    return F.upper(F.trim(col_of(c)))


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col_of(c)))


def is_truthy(c: str | Column) -> Column:
    """True for a tombstone flag meaning "deleted"; null and live texts are false."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(False)).otherwise(
        ~F.lower(F.trim(c.cast("string"))).isin(LIVE_FLAG_TEXTS))


def money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """A double price as an exact decimal, rounded half up; null when it overflows."""
    return col_of(c).try_cast(f"decimal({precision},{scale})")


def line_amount(qty: str | Column, price: str | Column) -> Column:
    """quantity x price with the price taken as decimal(12,2), exact in decimal(18,2)."""
    return (col_of(qty).cast("decimal(10,0)") * money(price)).cast("decimal(18,2)")


def sum_money(c: str | Column) -> Column:
    return F.sum(col_of(c)).cast("decimal(18,2)")


def millis_to_ntz(c: str | Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", col_of(c).cast("long"), epoch_ntz())


def seconds_to_ntz(c: str | Column) -> Column:
    return F.timestamp_add("SECOND", col_of(c).cast("long"), epoch_ntz())


def iso_to_ntz(c: str | Column) -> Column:
    """ISO-8601 text as a UTC wall-clock timestamp; junk gives null.

    Text with an offset is converted to UTC through its instant; text without
    one is taken as written.
    """
    c = col_of(c).cast("string")
    zoned = c.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    instant = c.try_cast("timestamp")
    as_utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())
    return F.when(zoned, as_utc).otherwise(c.try_cast("timestamp_ntz"))


def iso_seconds_text(c: str | Column) -> Column:
    """Timestamp written as YYYY-MM-DDTHH:MM:SS (no fraction, no zone)."""
    return F.date_format(col_of(c), "yyyy-MM-dd'T'HH:mm:ss")


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col_of(c)), "month")
