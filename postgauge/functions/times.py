"""Timestamps read and split in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``fmt`` read as a UTC time; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{fmt} XXX"))


def utc_fields(ts: Column) -> Column:
    """A timestamp shifted so that calendar functions (year, month, formatting) applied in
    the session time zone return its UTC fields."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_year(ts: Column) -> Column:
    return F.year(utc_fields(ts))


def utc_month(ts: Column) -> Column:
    """The UTC calendar month as ``yyyy-MM``."""
    return F.date_format(utc_fields(ts), "yyyy-MM")


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without a zone designator is read as UTC."""
    zoned = F.regexp_like(text, F.lit(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"))
    return F.when(zoned, F.try_to_timestamp(text)).otherwise(F.try_to_timestamp(F.concat(text, F.lit("Z"))))
