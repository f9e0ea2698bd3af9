"""Reusable column expressions.

All time buckets are computed from the instant itself, never through the
session time zone, so a result does not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.tables import WEI

SECONDS_PER_DAY = 86400

#: A plain integer: optional sign and digits, nothing else (no spaces, no
#: exponent, no fraction, no hex, no line break at the end).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

#: An address as the ledger writes it.
HEX_ADDRESS = r"^0x[0-9a-f]{40}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_instant(value: str | dt.datetime | int) -> Column:
    """A timestamp literal for a UTC instant.

    Accepts epoch seconds, an aware or naive ``datetime`` (naive means UTC) or
    text ``YYYY-MM-DD[ HH:MM[:SS[.ffffff]]]`` read as UTC.
    """
    if isinstance(value, int):
        return F.timestamp_seconds(F.lit(value))
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    since = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))


def is_transfer(positive: bool = False, to_col: str = "to_address",
                value_col: str = "value") -> Column:
    """A transaction that moves value to a recipient.

    The recipient must be present and not empty; the value must be present and
    non-zero, or strictly positive when ``positive`` is set.
    """
    to = F.col(to_col)
    value = F.col(value_col)
    moved = value > 0 if positive else value != 0
    return to.isNotNull() & (to != "") & value.isNotNull() & moved


def packed(address: Column | str) -> Column:
    """An address as bytes, which take half the room of its text in a shuffle.

    Hex addresses become their 20 bytes. Any other text keeps its own, after 21 zero bytes
    that tell it apart, so different addresses stay different. See :func:`unpacked`.
    """
    address = _col(address)
    return (F.when(address.rlike(HEX_ADDRESS), F.unhex(F.substring(address, 3, 40)))
            .otherwise(F.concat(F.lit(bytes(21)), address.cast("binary"))))


def unpacked(address: Column | str) -> Column:
    """The text of an address that :func:`packed` turned into bytes."""
    address = _col(address)
    return (F.when(F.octet_length(address) == 20, F.concat(F.lit("0x"), F.lower(F.hex(address))))
            .otherwise(F.substring(address, 22, 2 ** 31 - 1).cast("string")))


def strict_long(text: Column | str) -> Column:
    """Parse a plain integer into a long; anything else, or an overflow, is NULL."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def strict_decimal(text: Column | str) -> Column:
    """Parse a plain integer of up to 38 digits into ``decimal(38,0)``.

    A plain cast would round ``1.5`` to 2 and read ``1e3`` as 1000; the pattern
    guard rejects both, and ``try_cast`` turns longer numbers into NULL.
    """
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(WEI))


def wei_sum(c: Column | str) -> Column:
    """Exact sum of a Wei column."""
    return F.sum(_col(c).cast(WEI))


def exact_mean(c: Column | str) -> Column:
    """Mean as the exact decimal sum, cast to double, over the count.

    Only the final division rounds, so the mean is the same however the rows
    are split among partitions.
    """
    c = _col(c)
    return F.when(F.count(c) > 0, F.sum(c.cast(WEI)).cast("double") / F.count(c))
